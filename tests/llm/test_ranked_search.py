"""Ranks and scores against a plain version that scores every text for every query."""

import math
import re
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wasteflow.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    terms = lambda text: Counter(WORD.findall((text or "").translate(LOWER)))
    counted = [(i, terms(text)) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(word for _, c in counted for word in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 100 - 75 + 75 * c.total() * n_docs // max(n_words, 1)
            weight = lambda word: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1)))
            score = sum(n * weight(w) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w, n in terms(text).items() if c[w])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:10], 1)]
    return sorted(out)


def found(spark, docs, items, **options):
    rows = ranked_search.search(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"), **options)
    return sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize(("chunk", "queries"), [(ranked_search.CHUNK, ranked_search.QUERIES), (50, 7)])
def test_same_as_scoring_everything(spark, monkeypatch, chunk, queries):
    monkeypatch.setattr(ranked_search, "CHUNK", chunk)
    monkeypatch.setattr(ranked_search, "QUERIES", queries)
    random = np.random.default_rng(5)
    words = [f"w{k}" for k in range(300)] + ["Éa", "éa", "B2"]
    some = lambda n: " ".join(words[k] for k in np.minimum(random.zipf(1.3, n) - 1, len(words) - 1))
    docs = [(i, some(random.integers(1, 60))) for i in range(600)] + [(600, None), (601, ""), (602, "!?"), (603, "W1 w1, b2. " * 2000)]
    docs += [(700 + i, docs[3][1]) for i in range(30)]
    items = [(i, some(12)) for i in range(20)] + [(20, None), (21, "..."), (22, "unknown"), (23, docs[3][1]), (24, "w0 w0 w0")]
    assert found(spark, docs, items) == plainly(docs, items)


def test_no_documents_or_queries(spark):
    assert found(spark, [], [(1, "a")]) == []
    assert found(spark, [(1, "a")], []) == []


def test_a_task_keeps_one_chunk_at_a_time(monkeypatch):
    asked = ranked_search._queries(pa.table({"row": [0], "text": ["a b c"]}))
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(60)), "text": ["a b", "c", "b b c"] * 20})
    monkeypatch.setattr(ranked_search, "CHUNK", 10)
    seen, most = [], []

    def search_chunk(chunk, *_):
        seen.append(weakref.ref(chunk.most))
        most.append(sum(ref() is not None for ref in seen))

    monkeypatch.setattr(ranked_search, "search_chunk", search_chunk)
    vectors = (v.select(["doc_id", "n", "terms", "times"]) for v in ranked_search._count_words(asked.words)(iter([texts])))
    list(ranked_search._search(asked, np.ones(3), 60, 120, 10)(vectors))
    assert most == [1] * 6
