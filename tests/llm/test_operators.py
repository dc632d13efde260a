"""Text and embedding operators against brute-force versions on small made-up rows."""

import base64
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import boosting, embedding_dedup, fingerprints, line_dedup, mixing, near_dup, packing, pii, quality, sampling, secret_scan, successors, toxicity
from tillroll.llm.components import connected_components

DOC = "doc_id bigint, text string"


def words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


def texts():
    """Groups of edited copies, exact copies and odd rows."""
    draw, out = random.Random(3), []
    for group in range(6):
        base = words(group, 80)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(80)] = "edited"
            out.append(" ".join(copy))
    return [*out, out[0], out[0].upper(), "", None, "one two", "one two", "a b c d e", " \t\n", "x" * 50_000]


def shingles(text):
    found = re.findall(r"[^ \t-\r]+", (text or "").translate({x: x + 32 for x in range(65, 91)}))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_brute_force(spark):
    rows = list(enumerate(texts()))
    sets = [shingles(text) for _, text in rows]
    lowest = list(range(len(rows)))
    for _ in rows:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    lowest[i] = min(lowest[i], lowest[j])
    # A row without an id, a repeated row and a column whose name the operator uses itself.
    frame = spark.createDataFrame([(i, t, 1) for i, t in [*rows, rows[5], (None, "a b")]], f"{DOC}, component_id int")
    found = near_dup.near_duplicates(frame).collect()
    got = {row.doc_id: row for row in found if row.doc_id is not None}
    assert len(found) == len(rows) + 1
    assert [got[i].component_id for i, _ in rows] == lowest
    assert [got[i].n_shingles for i, _ in rows] == [len(x) for x in sets]
    assert all(row.kept == (row.doc_id == row.component_id) for row in got.values())


def test_near_duplicates_of_nothing(spark):
    assert near_dup.near_duplicates(spark.createDataFrame([], DOC)).collect() == []


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(9, i) for i in range(200, 260)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + hub + [(1, 1)], "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 9 for i in range(200, 260)}, 9: 9}


def test_line_dedup_keeps_the_first_of_similar_lines(spark):
    line = " ".join(words(1, 40))
    docs = spark.createDataFrame(
        [(2, f"own words here\n{line}.", 1), (1, f"{line}\n\nfirst text", 1), (3, line, 1), (4, None, 1), (5, "", 1)], f"{DOC}, n_chars bigint"
    )
    got = {r.doc_id: (r.text, r.n_chars) for r in line_dedup.drop_duplicate_lines(docs).collect()}
    assert got == {1: (f"{line}\n\nfirst text", 1), 2: ("own words here", 14), 4: (None, 1), 5: ("", 1)}
    assert line_dedup.drop_duplicate_lines(docs.limit(0)).collect() == []


def test_line_dedup_cuts_each_text_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one line\nanother"), (2, "one line")], DOC)
    line_dedup.drop_duplicate_lines(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_deduplication_keeps_one_of_repeated_rows(spark):
    line, other, third = (" ".join(words(i, 30)) for i in (1, 2, 3))
    rows = [(2, f"{line}\n{other}")] * 5 + [(2, f"{third}\nlast words")] + [(3, None)] * 4 + [(4, "")] + [(1, line)] * 2
    docs = spark.createDataFrame(rows, DOC).repartition(3)
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    wanted = [(1, line), (2, other), (2, f"{third}\nlast words"), (3, None), (4, "")]
    order = lambda found: sorted(map(tuple, found), key=str)
    assert order(r for r in lines.collect() if r.text) == order(x for x in wanted if x[1])
    assert order(corpus_pipeline.drop_near_duplicates(spark, lines, "").collect()) == order(wanted)
    near = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert order(near) == order({*rows})


def test_pieces_hold_each_text_once_and_fill_sequences(spark):
    import os

    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = [(i, t) for i, t in enumerate([*texts()[:20], None, "", "  two  spaces\n\n é½ <|endoftext|>", "a <|endoftext|>  b \n<|endoftext|><|endoftext|>", "<|endoftext", "word " * 700])]
    pieces = packing.pack(packing.token_pieces(spark.createDataFrame(rows, DOC), f"{folder}/byte_bpe_50k.tiktoken", 256), 256).collect()
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.length == 256 for p in own[1:]) and own[0].start == 0
    for number in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 256


def test_toxicity_on_texts_that_were_not_learnt(spark):
    draw = random.Random(5)

    def text(toxic):
        found = [draw.choice(("river", "stone", "cloud", "table", "green")) for _ in range(30)]
        # A made-up insult marks the toxic texts.
        return " ".join([*found, "grumblefool"] if toxic else found)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:300], "text string, toxic int"))
    got = toxicity.score_toxicity(spark.createDataFrame(rows[300:] + [(None, 0), ("", 0)], "text string, toxicity int"), model)
    got = got.collect()
    assert [r.toxicity >= 0.5 for r in got] == [bool(t) for _, t in rows[300:]] + [False, False]
    empty = toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert empty.intercept == 0


def test_copied_texts_count_once_in_fits(spark):
    rows = [(f"text {i} {'grumble' * (i % 2)}", i % 2) for i in range(2_000)]
    copied = [(None, 0)] * 3_000 + [("copied", 0)] * 2_000 + [("copied", 1)]
    docs = spark.createDataFrame(rows + copied, "text string, toxic int")
    assert 100 < sampling.draw_texts(docs, 200).count() < 300
    assert {tuple(r) for r in sampling.draw_texts(docs, 9_000, "toxic").collect()} == {*rows, ("", 0), ("copied", 0)}
    once = spark.createDataFrame([*rows, ("", 0), ("copied", 0)], docs.schema)
    assert toxicity.fit_toxicity(docs).intercept == pytest.approx(toxicity.fit_toxicity(once).intercept)


def test_quality_finds_broken_texts_without_labels(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):
        found = words(i, 60)
        bad = draw.choice((" ".join(f"{w.upper()}!!" for w in found), " ".join(found[:1] * 60), " | ".join(found), " ".join(f"{w}###" for w in found)))
        rows.append((bad, 0) if i % 5 == 0 else (" ".join(found) + ".", 1))
    docs = spark.createDataFrame(rows, "text string, good int")
    got = quality.score_quality(docs, quality.fit_quality(docs)).collect()
    assert np.mean([(r.quality >= 0.5) == r.good for r in got]) > 0.95
    assert quality.fit_quality(docs.limit(0)).intercept == 0


PARTS = ["a.b@c.de", "@", "x_", "1.2.3.4", "300.1.1.1", ".", "4111 1111-1111 1111", "4111111111111112", "+1 (22) 333-4444", "+", " ", "-", "é", "password", "token = ", ":", '"', "AKIA", "ABCDEFGHIJ123456", "0123456789abcdef", "api_key=", "ſecret:"]


def plain(text, patterns):
    return [(kind, *m.span()) for kind, pattern, valid in patterns for m in re.finditer(pattern, text, re.A) if valid(m)]


def test_exact_spans_match_plain_patterns():
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    personal = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) < 256),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and pii.luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    hidden = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) > 11),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) > 17),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) > 15),
    ]
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 12)))
        assert pii.base_personal_data(text) == plain(text, personal)
        assert sorted(secret_scan.base_secrets(text)) == sorted(plain(text, hidden))


def test_keys_are_reported_only_if_their_structure_holds():
    # Made-up structures, not real keys: version 1 and octets, as in an elliptic-curve key.
    key = secret_scan_sequence(b"\x02\x01\x01" + b"\x04\x28" + bytes(range(40)))
    token = base64.urlsafe_b64encode(b'{"alg":"none","typ":"made up"}').decode().rstrip("=")
    found = lambda text: [x[0] for x in secret_scan.confirmed_secrets(text, secret_scan.base_secrets(text))]
    assert found(f"see {base64.b64encode(key).decode()} here") == ["der_key"]
    assert found(f"see {base64.b64encode(key[:-1] + b'xx').decode()} here") == []
    assert found(f"bearer {token}.e30.c2ln") == ["signed_token"]
    assert found("A" * 64) == []


def test_only_private_keys_are_confirmed_also_in_hex(spark):
    # Made-up structures, not real keys.
    number, octets, name = b"\x02\x03\1\2\3", b"\x04\x20" + bytes(range(32)), secret_scan_sequence(b"\x06\x03\x2a\x03\x04")
    version, bits = b"\x02\x01\x00", b"\x03\x20" + bytes(range(32))
    private = [version + number * 8 + b"\x02\x10" + bytes(range(1, 17)), version + name + octets, name + octets, b"\x02\x01\x01" + octets]
    public = [name + bits, secret_scan_sequence(version + number + name) + name + bits, number + octets, version + octets]
    keys = [secret_scan_sequence(x) for x in private + public]
    assert [secret_scan.is_private_key(x) for x in keys] == [True] * 4 + [False] * 4
    text = f"x {keys[1].hex()} password=123456789012 {base64.b64encode(keys[5]).decode()}"
    row = secret_scan.find_secrets(spark.createDataFrame([(text, 5)], "text string, span_text int")).first()
    end = 2 + 2 * len(keys[1])
    assert [tuple(x) for x in row.spans] == [("hex", 2, end), ("der_key", 2, end), ("assign", end + 1, end + 22)]
    assert row.span_text == 5 and len(row.base_spans) == 2


def test_very_long_runs_of_digits_and_blanks(spark):
    import os

    import tokenizers

    folder, blanks = os.environ["TOKENIZER_DIR"], "a" + " " * 1_200_000 + "b <|endoftext|>" + "\n\t" * 9_000
    tokenizer = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.token_pieces(spark.createDataFrame([(1, blanks)], DOC), f"{folder}/byte_bpe_50k.tiktoken").orderBy("piece").collect()
    ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
    assert ids == [*tokenizer.encode(blanks, add_special_tokens=False).ids, 0]
    docs = spark.createDataFrame([(1, "1" * 1_000_000 + " 1.2.3.4")], DOC)
    assert [x.kind for x in pii.find_personal_data(docs, pii.fit_spans()).first().base_spans] == ["ip"]


def test_unpadded_keys_end_where_their_lengths_say():
    # Made-up structures, not real keys; none needs padding.
    fields = lambda *parts: b"".join(len(x).to_bytes(4, "big") + x for x in parts)
    keys = [base64.b64encode(fields(b"ssh-ed25519", bytes([i]) * 32)).decode() for i in range(3)]
    der = base64.b64encode(secret_scan_sequence(b"\x02\x01\x01" + b"\x04\x29" + bytes(range(41)))).decode()
    assert "=" not in der + keys[0]
    private = b"openssh-key-v1\0" + fields(b"none", b"none", b"") + b"\0\0\0\1" + fields(b"public", b"private" * 4 + b"123")
    private = base64.b64encode(private).decode()
    assert "=" not in private
    wrapped = "\r\n".join(der[i : i + 44] for i in range(0, len(der), 44))
    for text, wanted in (
        ("\n".join(f"ssh-ed25519 {x}" for x in keys), keys),
        ("\n".join(keys), keys),
        (f"{der}\nThe next line is prose", [der]),
        (f"{wrapped}\nThe next line is prose", [wrapped]),
        (f"{'A' * 64}\n{der}\n{keys[1]}\nnext\nwords", [der, keys[1]]),
        (f"{private}\nThe next line is prose", [private]),
        (f"{der}AAAA\nnext", []),
    ):
        assert [text[a:b] for _, a, b in secret_scan.confirmed_secrets(text, [])] == wanted


def secret_scan_sequence(body):
    return bytes([0x30, len(body)]) + body


def test_trees_choose_personal_formats_and_redact(spark):
    model = pii.fit_spans()
    rows, labels = pii.made_up_examples(400, seed=9)
    chosen = np.array([boosting.tree_chance(model.trees, row) >= model.threshold for row in rows])
    assert labels[chosen].mean() > 0.97 and chosen[labels == 1].mean() > 0.8
    # Made-up address and number.
    docs = spark.createDataFrame([(1, "mail ann@example.org now, SSN: 123-45-6789"), (2, None)], DOC)
    got = pii.redact(pii.find_personal_data(docs, model)).select("text").collect()
    assert [r.text for r in got] == ["mail [email] now, SSN: [number]", None]


def test_numbers_side_by_side_are_found_alone(spark):
    # Made-up phone numbers.
    numbers = ["555-123-4567", "555-987-6543", "(555) 222-1111"]
    texts = [" ".join(numbers[:2]), f"12 {numbers[0]}", f"call {' '.join(numbers)} now", "on 2024-01-15 2024-01-16"]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOC), pii.fit_spans()).orderBy("doc_id").collect()
    assert [[r.text[x.start : x.end] for x in r.spans] for r in found] == [numbers[:2], numbers[:1], numbers, []]


def test_fingerprints_follow_edits(spark):
    rows = [(i, " ".join(random.Random(i).sample(words(0, 500), 60))) for i in range(120)]
    docs = spark.createDataFrame([*rows, (200, rows[0][1]), (201, ""), (202, None)], DOC)
    known = fingerprints.lexicon(docs, most=0.9)
    edited = F.concat(F.substring("text", 1, 300), F.lit("entirely different words"))
    got = docs.select("doc_id", fingerprints.fingerprint(F.col("text"), known).alias("f"), fingerprints.fingerprint(edited, known).alias("e"))
    got = {r.doc_id: r for r in got.withColumn("near", fingerprints.likeness(F.col("f"), F.col("e"))).collect()}
    assert got[0].f == got[200].f and got[201].f == got[202].f and got[0].f != got[1].f
    assert np.mean([got[i].near for i in range(120)]) > 0.4


@pytest.mark.parametrize("count", [0, 1, 20_000])
def test_lexicon_holds_every_term(spark, count):
    draw = random.Random(count)
    held = [draw.randrange(-(1 << 63), 1 << 63) for _ in range(count)]
    # Hashes that agree in their lower half, and the ends of the range.
    held += [x << 32 for x in range(1, 40)] + [-(1 << 63), (1 << 63) - 1] if count else []
    others = [draw.randrange(-(1 << 63), 1 << 63) for _ in range(2_000)]
    known = fingerprints.placed(held)
    terms = spark.createDataFrame([(held[at : at + 500] + others[at : at + 500],) for at in range(0, 21_000, 500)], "t array<bigint>")
    got = [x for r in terms.select(F.filter("t", lambda term: known.holds(known.places, term)).alias("t")).collect() for x in r.t]
    assert sorted(got) == sorted(held)


@pytest.mark.parametrize("ids", [[5], [3, 9], list(range(0, 300, 7)), []])
def test_next_row_by_descending_id(spark, ids):
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids + ids[:1]] + [(None, "no id")], DOC)
    got = {r.doc_id: (r.next_key, r.next_value) for r in successors.with_next(docs, "doc_id", "text").collect()}
    order = sorted(ids, reverse=True)
    assert got == {a: (b, f"t{b}") for a, b in zip(order, order[1:] + order[:1], strict=True)}


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((40, 64))
    vectors = np.concatenate([centres + 0.2 * draw.standard_normal((40, 64)) for _ in range(6)] + [centres[:3]] * 2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 64), (902, [math.nan] * 64), (903, [1.0, None])]
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    links = np.array([got[i].n_links for i in range(len(vectors))])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903))


def test_vectors_of_every_length_are_searched(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.standard_normal(width).tolist()) for i, width in enumerate([64] * 40 + [2] * 40 + [5] * 40 + [1] * 4)]
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}

    def cosine(x, y):
        return len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9

    true = {i: sum(cosine(x, y) for j, y in rows if i != j) for i, x in rows}
    assert all(got[i] <= true[i] for i in true) and sum(got.values()) >= 0.97 * sum(true.values()) > 200


@pytest.mark.parametrize("count", [2_000, 200_000, 1_000_000])
def test_near_vectors_share_a_filter_at_every_table_size(count):
    draw = np.random.default_rng(6)
    first, second = np.linalg.qr(draw.standard_normal((1000, 64, 2)))[0].transpose(2, 0, 1)
    filters = embedding_dedup.cap_filters(count, 64, 0.9)
    held = [set(zip(*map(np.ndarray.tolist, embedding_dedup.passed(x, filters)), strict=True)) for x in (first, 0.9 * first + 0.19**0.5 * second)]
    assert len({row for row, _ in held[0] & held[1]}) >= 970


def test_rates_meet_the_targets(spark):
    kinds = {"sea": ["wave", "salt", "ship"], "hill": ["rock", "path", "goat"]}
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choices(kinds[k], k=50)), k) for i in range(200) for k in ["hill" if i % 5 == 0 else "sea"]]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "", "sea")], f"{DOC}, domain string")
    model = mixing.fit_domains(docs)
    soft = mixing.domain_probabilities(docs, model)
    rates = mixing.document_rates(soft, targets=[0.5, 0.5]).join(docs, "doc_id")
    got = {r.domain: r.t for r in rates.groupBy("domain").agg(F.sum(F.expr("tokens * rate")).alias("t")).collect()}
    assert got["hill"] == pytest.approx(got["sea"], rel=0.02)
    assert mixing.mix(docs, mixing.document_rates(soft, least=1.0)).select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("size", [4, 8])
def test_rates_meet_the_targets_of_overlapping_domains(spark, size):
    draw = np.random.default_rng(size)
    main, tokens = draw.integers(0, size, 600), draw.integers(1, 900, 600)
    p = 0.5 * draw.dirichlet(np.ones(size), 600) + 0.5 * np.eye(size)[main]
    possible = tokens * draw.uniform(0.5, 2, size)[main] @ p
    soft = spark.createDataFrame([(i, int(t), x.tolist()) for i, (t, x) in enumerate(zip(tokens, p, strict=True))], "doc_id bigint, tokens bigint, p array<double>")
    rates = np.array([r.rate for r in mixing.document_rates(soft, targets=(possible / possible.sum()).tolist()).orderBy("doc_id").collect()])
    shares = tokens * rates @ p
    assert (rates >= 0).all() and np.abs(shares / shares.sum() - possible / possible.sum()).max() < 0.01


def test_small_domains_are_one_and_columns_stay(spark):
    rows = [(i, f"w{i % 9} w{i % 9} common", f"d{i % 9}" if i % 2 else "d0", 7, 8) for i in range(180)]
    docs = spark.createDataFrame(rows, f"{DOC}, domain string, uses_of_row int, use_number int")
    model = mixing.fit_domains(docs, most=3)
    assert len(model.domains) == 4 and model.domains.count(None) == 1
    rates = mixing.document_rates(mixing.domain_probabilities(docs, model), least=1.0)
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) == set(rows)
    assert mixing.mix(docs, mixing.document_rates(mixing.domain_probabilities(docs.limit(0), model))).count() == len(rows)
