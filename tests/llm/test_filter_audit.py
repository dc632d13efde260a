"""The audit of text filters against applying the filters one after the other."""

import random
import re
from itertools import permutations

from tillroll.llm.byte_transducer import MEASURES, text_measures
from tillroll.llm.filter_audit import failure_counts, order_audit


def made_up_documents():
    """Texts of every kind of failure, copies in other sources, and odd rows."""
    draw, out = random.Random(5), []
    for number in range(400):
        size = draw.choice([0, 3, 49, 50, 60, 90])
        vocabulary = [draw.choice(["Wort", "wort", "été", "x", "NASA", "日本語", "long" * 20, "long" * 20 + "er"]) + str(draw.randrange(60)) for _ in range(draw.choice([5, 30, 80]))]
        text = draw.choice([" ", "\n", "\t ", "  "]).join(draw.choice(vocabulary) for _ in range(size))
        out.append((number, draw.choice(["a", "b", None]), text + draw.choice(["", "", " 5 %", " A|B"])))
    out += [(400 + k, draw.choice("ab"), out[draw.randrange(400)][2]) for k in range(80)]
    return [*out, (900, "b", None), (901, "a", ""), (902, "c", "y" * 300_000), (903, "c", "z " * 100_000)]


def figures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def test_measures_match_regular_expressions(spark):
    rows = made_up_documents()
    got = spark.createDataFrame(rows, "doc_id bigint, source string, text string").select("doc_id", text_measures("text").alias("m"))
    found = {row.doc_id: tuple(row.m[name] for name in MEASURES) for row in got.collect()}
    assert found == {doc_id: figures(text or "") for doc_id, _, text in rows}


def test_audit_matches_filters_applied_in_turn(spark):
    rows = made_up_documents()
    labels = {doc_id: (doc_id % 3 == 0, doc_id % 5 == 0) for doc_id, _, _ in rows if doc_id % 2}
    fails, seen = {}, set()
    for doc_id, _, text in sorted(rows, key=lambda x: x[0]):
        n, distinct, capitals, points, symbols = figures(text or "")
        conditions = [n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * points, symbols > 0, (text or "") in seen]
        fails[doc_id] = {name for name, failed in zip("ABCDE", conditions, strict=True) if failed}
        seen.add(text or "")
    want, shapley = {}, {}
    for part in ("a", "b", "c", ""):
        own = [doc_id for doc_id, source, _ in rows if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in fails[x]]
                redundant = sum(name in fails[x] for x in own) - len(gone)
                left = [x for x in left if name not in fails[x]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                want[part, order, step] = (
                    len(left), len(gone), redundant, sum(fails[x] == {name} for x in own),
                    sum(labels.get(x, (0, 0))[0] for x in gone), sum(labels.get(x, (0, 0))[1] for x in gone),
                )
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, source string, text string, fails int").repartition(7)
    marks = spark.createDataFrame([(k, int(g), int(t)) for k, (g, t) in labels.items()], "doc_id bigint, quality int, toxic int")
    got = order_audit(failure_counts(docs, marks)).collect()
    assert len(got) == len(want)
    for row in got:
        assert tuple(row)[3:9] == want[row.part, row.filter_order, row.step]
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert order_audit(failure_counts(docs, labels)).count() == 0
