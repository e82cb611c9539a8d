"""Find benchmark passages in a training corpus with a positional inverted index.

The corpus is indexed once: for every word, the positions at which it stands.
The index is cut into segments of some thousand texts, each small enough for
one task, and is stored, so that it can be asked again about other benchmarks.
A passage is found by taking the positions of its rarest word, moving them by
the word's place in the passage, and intersecting them with the moved
positions of the next rarest word, until all words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.llm.wordarrays import LETTERS_AND_DIGITS, Words, blocks, lists, words_of
from wasteflow.session import new_output_dir

WINDOW_WORDS = 10
# A near match may have each word this many places away from where it belongs.
SLOP_WORDS = 2
# A segment is closed once it has this many words.
SEGMENT_WORDS = 1_000_000
# Positions left free between two texts, so that no match runs from one into the next.
GAP = 16
# Benchmark text sent to the tasks at once; a larger benchmark takes more passes over the index.
QUERY_BYTES = 8 << 20
# A segment takes megabytes, and Parquet keeps a row group in memory when it writes or reads one.
# By default it looks at the group's size only after 100 rows; here it does so after each.
ROW_GROUPS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}

SEGMENTS = (
    "segment string, doc_ids array<bigint>, first_word array<int>,"
    " terms array<bigint>, first_position array<int>, positions array<int>"
)
MATCHES = (
    "segment string, place int, doc_id bigint, n_words bigint,"
    " items array<string>, near_items array<string>, hits array<struct<first:int,last:int>>"
)


def _segment(name: str, ids: list[pa.Array], counts: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    sizes, terms = np.concatenate(counts), np.concatenate(hashes).view(np.int64)
    order = np.argsort(terms, kind="stable")
    ordered = terms[order]
    begins = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    place = np.arange(len(terms)) + GAP * np.repeat(np.arange(len(sizes)), sizes)
    columns = [
        pa.concat_arrays(ids),
        np.r_[0, np.cumsum(sizes + GAP)].astype(np.int32),
        ordered[begins],
        np.r_[begins, len(ordered)].astype(np.int32),
        place[order].astype(np.int32),
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array([name]), *(lists(c, np.array([len(c)])) for c in columns)],
        names=["segment", "doc_ids", "first_word", "terms", "first_position", "positions"],
    )


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, number = TaskContext.get().partitionId(), 0
    gathered: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
    for batch in batches:
        ids, texts = batch.columns
        for row, data, offsets in blocks(texts):
            words = Words(data, offsets, LETTERS_AND_DIGITS)
            gathered.append((ids.slice(row, len(offsets) - 1), words.counts(), words.hashes))
            if sum(len(x[2]) for x in gathered) >= SEGMENT_WORDS:
                yield _segment(f"{task}-{number}", *zip(*gathered, strict=True))
                gathered, number = [], number + 1
    if gathered:
        yield _segment(f"{task}-{number}", *zip(*gathered, strict=True))


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positional index of ``docs`` to ``path`` and return it.

    Words are runs of digits, letters a-z in either case and characters beyond
    ASCII. A NULL text has no words.
    """
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    texts.mapInArrow(_segments, SEGMENTS).write.mode("errorifexists").options(**ROW_GROUPS).parquet(path)
    return docs.sparkSession.read.schema(SEGMENTS).parquet(path)


@dataclass
class Windows:
    """Passages to look for: each row of ``words`` has numbers of ``terms``, -1 beyond its length."""

    terms: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: list[str | None]


def windows_of(items: list[tuple], size: int = WINDOW_WORDS) -> Windows:
    """All runs of ``size`` consecutive words of (id, text) pairs; a shorter text is one passage."""
    rows, lengths, names = [], [], []
    for name, text in items:
        hashes = words_of(text or "", LETTERS_AND_DIGITS).hashes.view(np.int64)
        length = min(size, len(hashes))
        for first in range(len(hashes) - length + 1 if length else 0):
            row = np.zeros(size, dtype=np.int64)
            row[:length] = hashes[first : first + length]
            rows.append(row)
            lengths.append(length)
            names.append(None if name is None else str(name))
    words = np.array(rows, dtype=np.int64).reshape(-1, size)
    lengths = np.array(lengths, dtype=np.int64)
    used = np.arange(size) < lengths[:, None]
    terms = np.unique(words[used])
    return Windows(terms, np.where(used, np.searchsorted(terms, words), -1), lengths, names)


def _intersect(starts: np.ndarray, positions: np.ndarray, offset: int, slop: int) -> np.ndarray:
    """Those ``starts`` that have one of ``positions`` ``offset`` further on, or up to ``slop`` beside it."""
    from_ = starts + (offset - slop)
    # No position before it reaches the range, and the first one in it is enough.
    return starts[positions.searchsorted(from_) < positions.searchsorted(from_ + 2 * slop, side="right")]


def _matches(segment: dict[str, np.ndarray], windows: Windows, slop: int) -> tuple[list, np.ndarray]:
    """(window, starts, exact) for every passage found, and which words lie in an exact one."""
    terms, first, positions, docs = (segment[k] for k in ("terms", "first_position", "positions", "first_word"))
    found, hit = [], np.zeros(docs[-1], dtype=bool)
    if not len(terms):
        return found, hit
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    counts = np.where(terms[at] == windows.terms, first[at + 1] - first[at], 0)
    by_word = np.r_[counts, np.iinfo(np.int32).max][windows.words]
    present = np.flatnonzero(by_word.min(axis=1) > 0)
    rarest_first = np.argsort(by_word[present], axis=1, kind="stable")
    begins, ends = first[at].tolist(), first[at + 1].tolist()
    for w, order in zip(present.tolist(), rarest_first.tolist(), strict=True):
        length, row = int(windows.lengths[w]), windows.words[w].tolist()
        order = order[:length]  # the free places at the end count as the most frequent
        starts = positions[begins[row[order[0]]] : ends[row[order[0]]]] - order[0]
        for reach in sorted({slop, 0}, reverse=True):  # exact places are among the near ones
            for offset in order[1:]:
                if not len(starts):
                    break
                starts = _intersect(starts, positions[begins[row[offset]] : ends[row[offset]]], offset, reach)
            # A passage must begin and end in the same text.
            doc = np.searchsorted(docs, starts, side="right") - 1
            starts = starts[(starts >= 0) & (starts + length <= docs[np.minimum(doc + 1, len(docs) - 1)] - GAP)]
            if not len(starts):
                break
            found.append((w, starts, reach == 0))
            if reach == 0:
                hit[(starts[:, None] + np.arange(length)).ravel()] = True
    return found, hit


def _named(items: list[tuple[set, set]], which: int, n: int) -> pa.Array:
    return pa.array([sorted(x[which] - {None}) for x in items] or [[]] * n, pa.list_(pa.string()))


def _search(windows: Windows, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                name, ids = batch["segment"][row].as_py(), batch["doc_ids"][row].values
                segment = {k: batch[k][row].values.to_numpy() for k in ("first_word", "terms", "first_position", "positions")}
                docs, n = segment["first_word"], len(ids)
                found, hit = _matches(segment, windows, slop)
                items: list[tuple[set, set]] = [(set(), set()) for _ in range(n)] if found else []
                for w, starts, exact in found:
                    for doc in np.unique(np.searchsorted(docs, starts, side="right") - 1):
                        items[doc][0 if exact else 1].add(windows.items[w])
                edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
                begins, ends = edges[::2], edges[1::2]
                doc = np.searchsorted(docs, begins, side="right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array((x - docs[doc]).astype(np.int32)) for x in (begins, ends)], names=["first", "last"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * n, pa.string()), pa.array(np.arange(n, dtype=np.int32)), ids,
                        pa.array((np.diff(docs) - GAP).astype(np.int64)), _named(items, 0, n), _named(items, 1, n),
                        lists(runs, np.bincount(doc, minlength=n)),
                    ],
                    names=["segment", "place", "doc_id", "n_words", "items", "near_items", "hits"],
                )

    return search


def _covered(hits: Column) -> Column:
    """Number of words in the union of runs."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached"))
    return F.aggregate(
        F.array_sort(hits),
        zero,
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"], a["reached"]))).alias("n"),
            F.greatest(a["reached"], x["last"]).alias("reached"),
        ),
        lambda a: a["n"].cast("bigint"),
    )


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    item_col: str = "item_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """Where the indexed texts hold passages of ``benchmark``.

    One row per indexed text: ``doc_id``, ``n_words``, ``items`` (ids of the
    benchmark items with a passage of ``window`` words in it, sorted as text),
    ``near_items`` (the same, words up to ``slop`` places off), ``hits`` (runs
    of words in such passages, end exclusive) and ``n_hit`` (their number).
    An item without an id counts for the hits but can't be listed. Repeated
    items are listed once, and repeated texts get a row each.

    The benchmark goes to the tasks in parts of about ``query_bytes``, each
    asked in a pass of its own, so its size isn't limited by a task's memory.
    """
    if slop > GAP:
        raise ValueError(f"slop can be {GAP} at most")
    items = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string"))
    size = items.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    parts = size // query_bytes + 1
    passes = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(parts)) == part).collect()
        passes.append(index.mapInArrow(_search(windows_of([tuple(x) for x in own], window), slop), MATCHES))
    found = passes[0]
    if parts > 1:
        merged = [F.flatten(F.collect_list(c)).alias(c) for c in ("items", "near_items", "hits")]
        found = reduce(DataFrame.unionByName, passes).groupBy("segment", "place", "doc_id", "n_words").agg(*merged)
    return found.select(
        "doc_id", "n_words",
        F.array_sort(F.array_distinct("items")).alias("items"),
        F.array_sort(F.array_distinct("near_items")).alias("near_items"),
        "hits", _covered(F.col("hits")).alias("n_hit"),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Index ``docs`` in the shared folder and look for the passages of ``benchmark``."""
    index = build_index(docs, new_output_dir(docs.sparkSession, "positional_index"))
    return find_passages(index, benchmark)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items, and which ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold a passage of ``benchmark``; rows without an id stay."""
    found = find_contamination(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found"], "left_anti")
