"""Find the texts that fit each query best, by the words they share.

Rare words count more than frequent ones, repeated words count less each time,
and long texts need more repetitions than short ones. Scores are whole numbers,
so ranks don't depend on the order in which they were summed up.

The index keeps chunks of texts that resemble each other. In a chunk, every word
has a list of the texts that hold it, cut into blocks of neighbours, that is of
texts that are alike. A block has a summary: for each word that a query asks for
together with the list's own, the most that any of its texts gets for it. What a
query can get from a block at best is the sum over these, so a block is skipped
only if that sum lies below what the query has found already. All other blocks
are scored in full. Summaries take more room than the texts' own words, so a task
builds one chunk, answers all queries from it and drops it before the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wasteflow.llm.wordarrays import LETTERS_AND_DIGITS, Words, blocks, lists, mix
from wasteflow.session import new_output_dir

TOP = 10
# Texts of a chunk, and texts of a list that share a summary.
CHUNK, BLOCK = 2048, 32
# Queries answered in one pass over the index.
QUERIES = 2_000
# Random directions that texts are compared in to bring similar ones together.
DIRECTIONS = 24


class Queries(NamedTuple):
    """A bounded set of queries: the hashes of their words in order, and for each query its words' numbers and counts."""

    words: np.ndarray
    numbers: list[int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]


def _queries(rows: pa.Table) -> Queries:
    numbers, terms, counts = [], [], []
    column = rows["text"].combine_chunks()
    for row, data, offsets in blocks(column):
        words = Words(data, offsets, LETTERS_AND_DIGITS)
        for k, number in enumerate(rows["row"].slice(row, len(offsets) - 1).to_pylist()):
            own, n = np.unique(words.hashes[words.first[k] : words.first[k + 1]], return_counts=True)
            if len(own):
                numbers.append(number)
                terms.append(own)
                counts.append(n)
    known = np.unique(np.concatenate(terms)) if terms else np.zeros(0, np.uint64)
    return Queries(known, numbers, [np.searchsorted(known, own) for own in terms], counts)


def _count_words(known: np.ndarray):
    """Per text its number of words, how often it holds each of the ``known`` ones, and where it lies among similar ones."""
    bits = mix(np.arange(1, len(known) + 1)) >> np.uint64(8)
    signs = ((bits[:, None] >> np.arange(DIRECTIONS, dtype=np.uint64)) & np.uint64(1)).astype(np.int32) * 2 - 1
    powers = 1 << np.arange(DIRECTIONS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                words = Words(data, offsets, LETTERS_AND_DIGITS)
                n = words.counts()
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                asked = known[place] == words.hashes
                text = np.repeat(np.arange(len(n)), n)[asked]
                pairs, times = np.unique(text * len(known) + place[asked], return_counts=True)
                text, terms = np.divmod(pairs, len(known))
                sums = np.zeros((len(n), DIRECTIONS), dtype=np.int64)
                np.add.at(sums, text, signs[terms])
                sizes = np.bincount(text, minlength=len(n))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(n)), pa.array(n.astype(np.int64)), pa.array((sums > 0) @ powers),
                        lists(terms.astype(np.int32), sizes), lists(times.astype(np.int32), sizes),
                    ],
                    names=["doc_id", "n", "place", "terms", "times"],
                )

    return count


class Chunk(NamedTuple):
    """Texts of the index with what each gets for each word, and for every word that they hold (in order) its list, its blocks and their summaries."""

    docs: np.ndarray
    table: np.ndarray
    list_terms: np.ndarray
    list_sizes: np.ndarray
    list_docs: np.ndarray
    asked_sizes: np.ndarray
    asked_terms: np.ndarray
    most: np.ndarray


def _table(chunk_terms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """What each text (row) gets for each word of the chunk (column). All sums stay below 2^53, so they are exact."""
    table = np.zeros((len(sizes), len(chunk_terms)))
    table[np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(chunk_terms, terms)] = gains
    return table


def build_chunk(docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, gains: np.ndarray, together: list[np.ndarray]) -> Chunk:
    """Lists, blocks and summaries of similar texts; ``together`` has for each word all that a query asks for with it."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(terms, kind="stable")
    list_terms, list_sizes = np.unique(terms, return_counts=True)
    table, list_docs = _table(list_terms, sizes, terms, gains), text[order]
    asked, most, begin = [], [], 0
    for term, size in zip(list_terms.tolist(), list_sizes.tolist(), strict=True):
        own = np.intersect1d(together[term], list_terms, assume_unique=True)
        part = table[np.ix_(list_docs[begin : begin + size], np.searchsorted(list_terms, own))]
        most.append(np.maximum.reduceat(part, np.arange(0, size, BLOCK)).ravel().astype(np.int32))
        asked.append(own)
        begin += size
    return Chunk(docs, table, list_terms, list_sizes, list_docs, np.array([len(a) for a in asked]), np.concatenate(asked), np.concatenate(most))


def _chunks(batch: pa.RecordBatch, together: list[np.ndarray], n_texts: int, n_words: int) -> Iterator[Chunk]:
    """Chunks of the index from texts in order of ``place``, one at a time."""
    for row in range(0, len(batch), CHUNK):
        part = batch.slice(row, CHUNK)
        sizes = np.diff(part["terms"].offsets.to_numpy())
        terms, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        long = 25 + 75 * part["n"].to_numpy() * n_texts // n_words
        gains = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(long, sizes))
        yield build_chunk(part["doc_id"].to_numpy(), sizes, terms, gains, together)


class Best:
    """The ``top`` best texts found for a query so far, and the score that another one needs to be among them."""

    def __init__(self, top: int):
        self.top, self.needed = top, 1.0
        self.docs, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.needed
        docs, scores = np.r_[self.docs, docs[good]], np.r_[self.scores, scores[good]]
        order = np.lexsort((docs, -scores))[: self.top]
        self.docs, self.scores = docs[order], scores[order]
        if len(order) == self.top:
            self.needed = self.scores[-1]


def search_chunk(chunk: Chunk, queries: list[tuple[np.ndarray, np.ndarray]], best: list[Best]) -> None:
    """Bring ``best`` up to date with the texts of a chunk; each query has its words and their weights."""
    peaks = chunk.table.max(axis=0)
    begins, asked_begins = np.r_[0, np.cumsum(chunk.list_sizes)], np.r_[0, np.cumsum(chunk.asked_sizes)]
    n_blocks = -(-chunk.list_sizes // BLOCK)
    most_begins = np.r_[0, np.cumsum(n_blocks * chunk.asked_sizes)]
    weight_of = np.zeros(len(chunk.list_terms))
    asked_columns = np.searchsorted(chunk.list_terms, chunk.asked_terms)
    for (terms, weights), own in zip(queries, best, strict=True):
        place = np.minimum(np.searchsorted(chunk.list_terms, terms), len(chunk.list_terms) - 1)
        here = chunk.list_terms[place] == terms
        columns, weights = place[here], weights[here]
        order = np.argsort(-weights * peaks[columns], kind="stable")
        columns, weights = columns[order], weights[order]
        # What a text can get that is in none of the lists before this one.
        rest = np.cumsum((weights * peaks[columns])[::-1])[::-1]
        weight_of[columns] = weights
        seen = np.zeros(len(chunk.docs), dtype=bool)
        for column, left in zip(columns.tolist(), rest.tolist(), strict=True):
            if left < own.needed:
                break
            asked = asked_columns[asked_begins[column] : asked_begins[column + 1]]
            most = chunk.most[most_begins[column] : most_begins[column + 1]].reshape(-1, len(asked))
            bounds = most @ weight_of[asked]
            held = chunk.list_docs[begins[column] : begins[column + 1]]
            # The best half of the blocks first: what they give may rule out the others.
            for part in np.array_split(np.argsort(-bounds), 2):
                open_ = np.zeros(len(bounds), dtype=bool)
                open_[part[bounds[part] >= own.needed]] = True
                docs = held[np.repeat(open_, BLOCK)[: len(held)]]
                docs = docs[~seen[docs]]
                if len(docs):
                    seen[docs] = True
                    own.add(chunk.docs[docs], chunk.table[np.ix_(docs, columns)] @ weights)
        weight_of[columns] = 0


def _search(queries: Queries, weights: np.ndarray, n_texts: int, n_words: int, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_term: list[list[np.ndarray]] = [[] for _ in queries.words]
        for own in queries.terms:
            for term in own.tolist():
                of_term[term].append(own)
        together = [np.unique(np.concatenate(own)) for own in of_term]
        weighted = [(terms, weights[terms] * n) for terms, n in zip(queries.terms, queries.counts, strict=True)]
        best = [Best(top) for _ in weighted]
        for batch in batches:
            chunks = _chunks(batch, together, n_texts, n_words)
            while (chunk := next(chunks, None)) is not None:
                search_chunk(chunk, weighted, best)
                del chunk
        sizes = [len(own.docs) for own in best]
        if sum(sizes):
            columns = np.repeat(queries.numbers, sizes), np.concatenate([own.docs for own in best]), np.concatenate([own.scores for own in best]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "doc_id", "score"])

    return search


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _answer(texts: DataFrame, queries: Queries, top: int, path: str) -> DataFrame:
    """The best texts for a bounded set of queries, found by one index."""
    vectors = _stored(texts.mapInArrow(_count_words(queries.words), "doc_id bigint, n bigint, place bigint, terms array<int>, times array<int>"), f"{path}/vectors")
    n_texts, n_words = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(queries.words))
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[found["term"].to_numpy()] = found["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=float)

    # Texts with the same place may be many; their ids split them over tasks.
    sorted_ = vectors.where("size(terms) > 0").repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    found = sorted_.select("doc_id", "n", "terms", "times").mapInArrow(_search(queries, weights, n_texts, n_words, top), "row bigint, doc_id bigint, score bigint")
    return _stored(found, f"{path}/found")


def search(
    docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``top`` texts of ``docs`` for each row of ``queries``: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Words are runs of letters, digits and characters beyond ASCII, without regard
    to the case of A-Z. Only texts that share a word with the query are ranked;
    equal scores are ranked by id. NULL and empty texts, on either side, find
    nothing. Rows that repeat an id are ranked like any others.
    """
    spark = docs.sparkSession
    root = new_output_dir(spark, "ranked_search")
    asked = _stored(queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).cast("string").alias("text"), F.monotonically_increasing_id().alias("row")), f"{root}/queries")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    parts = -(-asked.count() // QUERIES)
    found = spark.createDataFrame([], "row bigint, doc_id bigint, score bigint")
    for part in range(parts):
        # About QUERIES rows reach the driver at once, however many there are.
        own = _queries(asked.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == part).select("row", "text").toArrow())
        if own.numbers:
            found = found.union(_answer(texts, own, top, f"{root}/part={part}"))
    best_first = Window.partitionBy("row").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(asked.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
