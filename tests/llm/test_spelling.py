"""Spelling variants against comparing all pairs of words."""

import random

import numpy as np
import pytest

from tillroll.llm import spelling
from tillroll.llm.letter_tree import letters, one_edit
from tillroll.llm.spelling import group_spellings, letter_runs


def near(x, y):
    """Whether one inserted, deleted or replaced character turns x into y."""
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y, strict=True)) == 1
    x, y = sorted((x, y), key=len)
    return len(y) == len(x) + 1 and any(y[:i] + y[i + 1 :] == x for i in range(len(y)))


def made_up_counts():
    """Words over few letters with edits, anagrams and equal counts."""
    draw, counts = random.Random(4), {}
    for _ in range(120):
        word = "".join(draw.choices("abcdeéü", k=draw.randint(6, 9)))
        counts[word] = draw.choice([5, 30, 200, 200])
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(word))
            other = word[:at] + draw.choice(["", "x", word[at] * 2, "a"]) + word[at + 1 :]
            counts.setdefault(other, draw.choice([4, 5, 6, 40]))
        counts.setdefault("".join(sorted(word)), 5)
    return {**counts, "y" * 700: 25, "y" * 699: 5, "y" * 350 + "z" + "y" * 349: 5}


@pytest.mark.parametrize("box,sample", [(2_000, 50_000), (8, 50_000), (20, 90)])
def test_groups_match_all_pairs(spark, monkeypatch, box, sample):
    monkeypatch.setattr(spelling, "BOX", box)
    counts = made_up_counts()
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = {row.word: row for row in group_spellings(spark.createDataFrame(rows, "word string").repartition(5), sample=sample).collect()}
    kept = {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    assert set(got) == set(kept)
    forms, found = {}, {word: [x for x in kept if near(word, x)] for word in kept}
    for word, others in found.items():
        best = min(others, key=lambda x: (-kept[x], x), default=None)
        forms[word] = best if best and kept[best] >= 5 * kept[word] else None
    assert sum(x is not None for x in forms.values()) > 30
    for word, row in got.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        assert tuple(row) == (word, form, root, kept[word], len(found[word]), kept[form] if form else None)


def test_runs_are_maximal_and_lower_cased(spark):
    texts = [(1, "Straße ÉCOLES xyz abcdef1ghijkl"), (2, None), (3, "short"), (4, "A" * 300_000)]
    got = letter_runs(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, "abcdef"), (1, "ghijkl"), (1, "straße"), (1, "Écoles"), (4, "a" * 300_000)]


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_equal_and_swapped_words_are_not_near():
    assert not one_edit(letters(["abcd"]), letters(["abdc"])).any()
    assert np.array_equal(one_edit(letters(["abcd", "abcd"]), letters(["abcdd", "abxcy"])), [True, False])
