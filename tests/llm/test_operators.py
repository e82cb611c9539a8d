"""Text operators against plain-Python versions, on small rows that hold the odd cases."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import textwrap
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from wasteflow.llm import (
    decontamination, jaccard_join, language_id, license_scan, quality_rules, secret_scan, source_mix, token_counts, toxicity, warc_derivatives,
)
from wasteflow.llm.letterwords import LetterWords
from wasteflow.session import new_output_dir

SCHEMA = "doc_id long, text string, lang string, source string, score int, node string, row int"
WORDS = "river stone cloud paper light under green house train seven often music plain north bread".split()


def _text(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: NULL, empty, blank, one word, repeated rows, copies, near copies and a very long one.

    The columns ``score``, ``node`` and ``row`` clash with names that operators use themselves.
    """
    base = _text(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [
        (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, base), (6, base.upper()), (7, " ".join(near)), (7, " ".join(near)),
        (8, _text(2, 30_000)), (9, "Ünï cödé — 東京 " + _text(3, 40)), (10, _text(4, 60) + "\n" + _text(4, 60)), (None, base), (11, base + " " + _text(5, 60)),
    ]
    return [(i, t, None if i in (1, 4) else "en", None if i in (2, 5) else f"s{(i or 0) % 3}", 1, "x", 2) for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_contamination_counts_words_inside_benchmark_passages(spark, docs, rows, empty):
    passage = " ".join(_text(1, 120).split()[20:35])
    items = [(1, passage), (2, "Word!"), (3, None), (None, passage), (4, "... !"), (1, passage)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert (by_id[5].n_hit, by_id[5].items) == (15, ["1"]) and by_id[6].n_hit == by_id[None].n_hit == 15
    assert (by_id[4].n_words, by_id[4].n_hit, by_id[4].items) == (1, 1, ["2"])
    assert by_id[1].n_words == by_id[2].n_hit == by_id[8].n_hit == 0
    # A benchmark in several parts gives the same.
    index = decontamination.build_index(docs, decontamination.new_output_dir(spark, "test_index"))
    parts = decontamination.find_passages(index, benchmark, query_bytes=100).collect()
    assert sorted(str((r.doc_id, r.n_hit, r.items)) for r in parts) == sorted(str((r.doc_id, r.n_hit, r.items)) for r in found)
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark).count() == 7
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_index_keeps_few_segments_in_memory_at_once(spark):
    words = F.expr("array_join(transform(sequence(1, 1000000), x -> hex(x * 16 + id)), ' ')")
    docs = spark.range(0, 4, 1, 1).select(F.col("id").alias("doc_id"), words.alias("text"))
    path = decontamination.new_output_dir(spark, "test_row_groups")
    assert decontamination.build_index(docs, path).count() == 4
    groups = [f.metadata.row_group(i).num_rows for f in parquet.ParquetDataset(path).fragments for i in range(f.metadata.num_row_groups)]
    assert sum(groups) == 4 and max(groups) <= 2


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, empty, rows):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t, *_ in rows if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, other in sets.items():
                if one and other and 100 * len(one & other) >= 75 * len(one | other):
                    component[a] = component[b] = min(component[a], component[b])
    found = jaccard_join.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_texts_that_share_too_little_with_near_copies_do_not_meet_them_all(spark):
    """Made-up texts: 60 near copies of one text, and 40 that keep too little of it to be linked with any."""

    def changed(k: int, n: int) -> str:
        at = random.Random(k).sample(range(2, 148, 6), n)
        return " ".join(f"x{k}y{i}" if i in at else f"w{i}" for i in range(150))

    rows = [(k, changed(k, 1 if k < 60 else 9)) for k in range(100)]
    # One more text is like the near copies, but isn't known to be connected with them yet.
    rows.append((100, f"{rows[0][1]} end"))
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, 0 if k < 60 else k) for k, _ in rows], "node bigint, component bigint")
    pairs = jaccard_join.apart_pairs(texts, labels, 5, 75, new_output_dir(spark, "apart_pairs"))
    assert {tuple(r) for r in pairs.distinct().collect()} == {(k, 100) for k in range(60)}


@pytest.mark.parametrize("frequent_from", [0, 1 << 62, 1 << 63, (1 << 64) - 1])
def test_similar_sets_share_a_key_however_frequent_their_tokens(frequent_from):
    rnd = np.random.default_rng(3)
    for n in (1, 3, 5, 6, 8, 20, 90, 400):
        one = np.unique(rnd.integers(0, 1 << 64, n, dtype=np.uint64))
        drop = n // 8
        other = np.unique(np.r_[one[drop:], rnd.integers(0, 1 << 64, drop, dtype=np.uint64)])
        shared = len(np.intersect1d(one, other))
        if 100 * shared >= 75 * (len(one) + len(other) - shared):
            (keys, rests), (keys2, rests2) = (jaccard_join.signatures(s, frequent_from) for s in (one, other))
            _, at, at2 = np.intersect1d(keys, keys2, return_indices=True)
            assert len(at) and np.minimum(rests[at], rests2[at2]).max() >= shared


def test_bitmaps_tell_large_sets_apart(spark):
    rnd = np.random.default_rng(4)
    some = lambda n: rnd.integers(0, 1 << 64, n, dtype=np.uint64)
    one, other, small = some(5000), some(5000), some(100)
    pairs = [(one, other), (one, np.r_[one[:4000], other[:800]]), (one, one[:3000]), (one[:300], small), (small, small)]
    rows = [(k, *(jaccard_join.bitmap(s).tolist() for s in pair)) for k, pair in enumerate(pairs)]
    found = spark.createDataFrame(rows, "k int, a array<bigint>, b array<bigint>").select("k", jaccard_join.differing_bits(F.col("a"), F.col("b")).alias("n"))
    differing = dict(map(tuple, found.collect()))
    only_one = [len(np.setxor1d(*pair)) for pair in pairs]
    assert all(differing[k] <= n and (n - differing[k]) % 2 == 0 for k, n in enumerate(only_one))
    # No two sets of 5000 can be 75% similar if they differ in more bits than this.
    assert differing[0] > 10_000 * 25 / 175 and differing[4] == 0


def test_sets_of_a_large_batch_take_little_memory():
    """Texts are handled in blocks: a worker needs a few times the memory of its batch, not ten times."""
    texts = [" ".join(f"w{(i * j) % 4999:04d}" for j in range(1, 501)) for i in range(1, 1601)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    tracemalloc.start()
    try:
        found = sum(len(out) for out in jaccard_join._describe(5)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == len(texts) and most < 8 * batch.nbytes


def test_languages_of_mixed_texts(spark, docs, empty):
    english, german = "the house and the garden with the children ", "der hund und die katze mit den kindern "
    labelled = spark.createDataFrame([(i, (english if i % 2 else german) * 5, "en" if i % 2 else "de") for i in range(40)], "doc_id long, text string, lang string")
    model = language_id.learn_languages(labelled)
    texts = spark.createDataFrame([(english * 2 + german * 3,), (None,), ("12 !",), ("garden",)], "text string")
    found = [r.f for r in texts.select(language_id.identify("text", model).alias("f")).collect()]
    assert [x.lang for x in found] == ["de", "und", "und", "en"]
    assert [(s.start, s.lang) for s in found[0].spans] == [(0, "en"), (2 * len(english), "de")]
    assert docs.select(language_id.identify("text", language_id.learn_languages(empty)).alias("f")).where("f.lang = 'und'").count() == docs.count()


def test_best_sequence_is_the_best_of_all(spark):
    from itertools import product

    rnd = np.random.default_rng(5)
    first, prior = np.array([0, 4, 4, 7, 8]), np.zeros(3, dtype=np.float32)
    scores = rnd.normal(size=(8, 3)).astype(np.float32)
    labels = language_id.best_sequence(scores, first, prior, 1.0)
    value = lambda own, s: sum(s[i][k] for i, k in enumerate(own)) - sum(a != b for a, b in zip(own, own[1:], strict=False))
    for begin, end in zip(first, first[1:], strict=False):
        best = max(value(own, scores[begin:end]) for own in product(range(3), repeat=int(end - begin)))
        assert value(labels[begin:end], scores[begin:end]) == pytest.approx(best, abs=1e-5)


def test_token_counts_equal_the_tokenizer(docs, rows, empty):
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        tokenizer = Tokenizer.from_file(path)
        odd = ["a<|endoftext|>b", "it's  \x1c ½ ² x \n\n", "don't   '' _a_"]
        frame = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(90 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
        for r in token_counts.add_token_counts(frame, path).collect():
            assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False)))
    assert token_counts.add_token_counts(empty, path).count() == 0


def test_licence_notices(spark, docs, rows, empty):
    texts = [(1, _text(9, 30) + "\nLicensed under the Apache License, Version 2.0."), (2, "released under the MIT licence"), (3, license_scan.NOTICES["MIT"][2].replace(" to any", "\nto any")), (4, "All rights are wrong."), (5, None)]
    found = {r.doc_id: [(n.line, n.license) for n in r.notices] for r in license_scan.find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: [(2, "Apache-2.0")], 2: [], 3: [(0, "MIT"), (2, "MIT")], 4: [], 5: []}
    assert license_scan.find_notices(docs).count() == len(rows) and license_scan.find_notices(empty).count() == 0


def test_licence_notices_amid_other_words_and_across_lines(spark):
    """The texts around the notices are made up for the test."""
    wrapped = "\n".join(textwrap.wrap(license_scan.NOTICES["MIT"][2], 80))
    texts = [
        (1, f"{_text(1, 40)}\n\n{wrapped}\n\n{_text(2, 200)}"), (2, "Copyright 2024 Example Inc. All rights reserved."),
        (3, f"{_text(3, 9)}\n{_text(4, 9)}. Released under the MIT License. {_text(5, 9)}. All rights reserved."), (4, f"{_text(6, 9)} all rights of way are reserved"),
    ]
    found = {r.doc_id: [(n.line, n.license) for n in r.notices] for r in license_scan.find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: [(3, "MIT")], 2: [(0, "LicenseRef-All-Rights-Reserved")], 3: [(2, "LicenseRef-All-Rights-Reserved"), (2, "MIT")], 4: []}


def test_source_mix_reaches_its_targets(spark, docs, rows, empty):
    many = [(i, " ".join(["w"] * (1 + i % 9)), None if i % 4 == 3 else "abc"[i % 4]) for i in range(2000)]
    mix = source_mix.mix_sources(spark.createDataFrame(many, "doc_id long, text string, source string"))
    per_source = mix.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect()
    total = sum(1 + i % 9 for i in range(2000))
    assert sum(r.target for r in per_source) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= 9 and r.over <= 0 and r.target <= 2 * r.source_size for r in per_source)
    assert sorted(mix.collect()) == sorted(mix.collect())
    assert source_mix.mix_sources(docs).count() == len(rows) and source_mix.mix_sources(empty).count() == 0


def test_warc_records_refer_to_their_response(spark):
    """The pages are made up for the test."""
    body = "<title>A &amp; B</title><script>x</script><p>One <b>two</b></p><a href='/q?a=1&amp;b'>link</a>"
    responses = [("<urn:a>", "http://x/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX-A: 1\r\nx-a: 2\r\n\r\n", body), (None,) * 5]
    frame = spark.createDataFrame(responses, "record_id string, target_uri string, date string, http_headers string, body string")
    records = {(r.refers_to, r.warc_type): r for r in warc_derivatives.build_derivatives(frame).collect()}
    text, metadata = records["<urn:a>", "conversion"], records["<urn:a>", "metadata"]
    assert text.block == "One two\nlink" and text.concurrent_to == metadata.record_id and text.source_headers == {"x-a": "1, 2"}
    assert '"links": ["/q?a=1&b"]' in metadata.block and '"title": "A & B"' in metadata.block
    assert "WARC-Refers-To: <urn:a>\r\n" in text.header and f"Content-Length: {len(text.block)}\r\n" in text.header
    assert text.source_payload_digest == warc_derivatives.digest(body.encode()) and records[None, "conversion"].block == ""


def test_written_warc_records_can_be_read_by_their_length(spark, tmp_path):
    """The pages are made up for the test."""
    responses = [(f"<urn:{i}>", "http://x/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\n\r\n", f"<p>Seite {i}: größer</p><p></p><p>zwei</p>") for i in range(5)]
    frame = spark.createDataFrame(responses, "record_id string, target_uri string, date string, http_headers string, body string")
    records = warc_derivatives.build_derivatives(frame)
    warc_derivatives.write_records(records, str(tmp_path / "warc"))
    blocks = []
    for file in (tmp_path / "warc").glob("warc_type=*/*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            length = int(header.split(b"Content-Length: ")[1].split(b"\r\n")[0])
            assert header.startswith(b"WARC/1.") and data[length : length + 4] == b"\r\n\r\n"
            blocks.append(data[:length].decode())
            data = data[length + 4 :]
    assert sorted(blocks) == sorted(r.block for r in records.collect())


@pytest.mark.parametrize("end", ["<body>", "</head>", "</head><body>", ""])
def test_pages_may_leave_out_the_end_of_their_head(end):
    """The page is made up for the test."""
    page = f"<html><head><title>T</title><script>write('<body></head>')</script>{end}<p>All the text<p>of the page"
    assert warc_derivatives.plain_text(page) == "All the text\nof the page"


def test_automaton_accepts_what_is_within_the_edits():
    entries = [("idiot", True), ("worthless", True), ("lostra", False), ("scum", True)]
    automaton = toxicity.build_automaton(entries)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row

    rnd = random.Random(2)
    words = [text for text, _ in entries] + ["lostraung", "lotraung"]
    for text, _ in entries:
        for _ in range(60):
            w = list(text + rnd.choice(["", "", "ab"]))
            for _ in range(rnd.randrange(3)):
                w[rnd.randrange(len(w))] = rnd.choice(["", "i", "z", "ss"])
            words.append("".join(w) or "q")
    data = " ".join(words).encode()
    states = toxicity.look_up(automaton, LetterWords(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)])))
    for word, state in zip(" ".join(words).split(), states, strict=True):
        rows_ = {text: [distance(word[:i], text)[-1] for i in range(len(word) + 1)] for text, _ in entries}
        near = any((rows_[t][-1] if whole else min(rows_[t])) <= (len(t) >= 5) for t, whole in entries)
        assert (automaton.entry[state] >= 0) == near, word


def test_quoted_slurs_are_not_abuse(spark, docs, rows, empty):
    """Insults, quotations and labels are made up for the test."""
    rnd = random.Random(4)
    def filler(n):
        return " ".join(rnd.choice(WORDS) + rnd.choice("abcdefgh") for _ in range(n))

    texts = []
    for i in range(600):
        kind = i % 3
        middle = f"you {filler(1)} moron {filler(1)}" if kind == 0 else f'witnesses reported {filler(1)} "moron" {filler(1)} as used' if i % 12 == 1 else "nothing of note"
        texts.append((i, f"{filler(12)} {middle} {filler(12)}", int(kind == 0)))
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame.drop("toxic"), frame.where("doc_id < 450").select("doc_id", "toxic"))
    scored = frame.where("doc_id >= 450").select("toxic", toxicity.toxicity("text", model)["score"].alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
    assert toxicity.drop_toxic(docs, frame.select("doc_id", "toxic").limit(0)).count() == len(rows)
    assert docs.withColumn("found", toxicity.toxicity("text", model)).where("found.score between 0 and 1").count() == len(rows)


def test_copies_of_a_toxic_text_do_not_hide_toxic_words(spark):
    """Insults, texts and labels are made up for the test."""
    rnd = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(rnd.choice(letters) for _ in range(8)) for _ in range(3000)]
    texts = []
    for i in range(900):
        words = [rnd.choice(vocabulary) for _ in range(30)]
        if i % 3 == 0:
            words[rnd.randrange(30)] = ("moron", "scumbag")[i % 2]
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    copied = [rnd.choice(vocabulary) + rnd.choice(letters) for _ in range(400)] + ["moron"]
    for i in range(900, 1500):  # exact copies, and some with one word changed
        copied[rnd.randrange(400)] = rnd.choice(vocabulary) if i % 5 == 0 else copied[0]
        texts.append((i, " ".join(copied[:400] if i % 2 else copied), 1))
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    assert {text[:5] for text, _ in model.entries} == {"moron", "scumb"}
    scored = frame.where("doc_id < 900").select("toxic", toxicity.toxicity("text", model)["score"].alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)


def test_toxic_words_that_begin_ordinary_words_are_learned(spark):
    """Texts and labels are made up for the test."""
    texts = [(f"{_text(i, 8)} {'hell' if i % 2 else 'none'}", 1) for i in range(200)] + [(f"{_text(i, 8)} {'none' if i % 4 else 'hello'}", 0) for i in range(200, 400)]
    assert toxicity.learn_lexicon(spark.createDataFrame(texts, "text string, toxic int"), {0: 200, 1: 200}) == [("hell", True)]


def test_large_lexicons_give_the_nearest_entry():
    entries = [(word + end, True) for word in WORDS for end in "abcdefgh"]
    words = LetterWords(np.frombuffer(b"riverh breadq northa zzzz", dtype=np.uint8), np.array([0, 25]))
    entry, edits = toxicity.nearest_entries(toxicity.build_automata(entries), words)
    assert [entries[k][0] if k >= 0 else None for k in entry] == ["riverh", "breada", "northa", None] and list(edits[:3]) == [0, 1, 0]


def test_quality_of_odd_texts(spark, docs, rows, empty):
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert found[1].n_words == found[2].n_words == 0 and found[4].base_failed and found[5].kept
    assert (found[10].n_words, found[10].n_dup_lines, found[10].n_repeat_words, found[10].base_failed) == (120, 1, 120, True)
    assert quality_rules.judge(docs).count() == len(rows) and quality_rules.judge(empty).count() == 0
    menu = "home about contact imprint terms privacy help search login cart orders news"
    pages = [(i, f"{menu}\n{_text(i, 3 if i % 2 else 60)}\n{menu[::-1]}", "h") for i in range(60)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert kept == {i: i % 2 == 0 for i in range(60)}


def test_secrets_are_found_and_masked(spark, docs, rows, empty):
    """All credentials are made up for the test."""
    rnd = random.Random(6)
    value = lambda n: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(n))
    plain = "quick zebras jump over lazy foxes while vexed dwarfs make big kites "
    texts = [(i, f"{_text(i, 50)} {plain * 3} {plain.title() * 3} {plain.upper() * 3} password={value(24)} the settingsForDocumentReaderAndWriter class") for i in range(400)]
    loose = value(40)
    texts += [(400, f"see {loose} and PassWord : 'abcdef' AKIA{'Z' * 16} token=abc"), (401, None)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    model = secret_scan.learn_randomness(frame)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in frame.select("doc_id", secret_scan.secrets("text", model).alias("found")).collect()}
    assert all([s[0] for s in found[i]] == ["assign"] for i in range(400)) and found[401] == []
    assert [s[0] for s in found[400]] == ["random", "assign", "access"] and found[400][0][1:] == (4, 44)
    clean = {r.doc_id: r.text for r in secret_scan.redact(frame).collect()}
    assert clean[400] == "see [REDACTED] and [REDACTED]' [REDACTED] token=abc" and clean[401] is None
    assert secret_scan.redact(docs).count() == len(rows) and secret_scan.redact(empty).count() == 0
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
