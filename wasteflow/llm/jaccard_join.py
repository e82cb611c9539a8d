"""Link near-duplicate texts by the Jaccard similarity of their word n-grams.

Two texts that share most of their n-grams must also share some among the
first ones of each, in any order fixed for all texts. So only such a prefix is
indexed, with the n-grams that are rare in the corpus first. Where a prefix
reaches n-grams that are frequent (a passage that thousands of texts repeat),
single ones would bring together texts that have little else in common. These
n-grams are spread over classes, the prefix is made longer, and pairs of the
same class are indexed instead: the longer prefixes share more n-grams than
there are classes, so that one class holds two of them.

Texts that meet in the index are compared in full. Copies with equal sets are
compared once. Within a group that meets, each text is first compared with a few
of them, one by one, and then only with texts that aren't yet known to be
connected. For that last comparison large groups are indexed once more, by how
frequent n-grams are among themselves: what all near copies of a text share comes
last, so a text that has only this in common with them, and too little of it,
doesn't meet them again. A bitmap of each set rules out most pairs below the limit
before a full comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wasteflow.llm.components import connected_components
from wasteflow.llm.wordarrays import NOT_SPACE, Words, blocks, lists, mix
from wasteflow.session import new_output_dir, remove_output

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Classes of frequent n-grams; the prefix grows by as many.
CLASSES = 4
# Sets with more n-grams are indexed by single ones only.
MAX_PAIRED = 8_000
# Counters of the frequency table: its size doesn't depend on the corpus.
COUNTERS = 1 << 20
CHUNK = 1 << 16
# An n-gram is frequent if its counter holds this many times the average, and at least this many.
FREQUENT_SHARE, FREQUENT_LEAST = 4, 64
# Least number of 64-bit words of a set's bitmap. Larger sets have longer ones, with two bits or more for each n-gram:
# in a bitmap that is too short for them, unrelated sets look similar.
BITMAP_WORDS = 16
# Texts of a key that all others are compared with, one after the other, before the rest are compared with each other.
PIVOTS = 3
# Texts of a key that are compared with each other as they are; those of larger keys are indexed once more.
FEW = 64
# Bits of the filter that keeps the sets of texts worth comparing.
FILTER_BITS = 1 << 24

_HASH_BITS = np.uint64(58)
# Above the binary logarithm of any counter.
_NEVER_FREQUENT = 63


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words in a block of texts, and their number per text.

    A text with fewer words has one run, of all its words.
    """
    words = Words(data, offsets, NOT_SPACE)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts, first = words.counts(), words.first[:-1]
    padded = np.r_[words.hashes, np.zeros(size, dtype=np.uint64)]
    runs = sum(padded[j : len(words) + j] * factors[j] for j in range(size)) if len(words) else padded[:0]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[first[text] : first[text] + counts[text]]
        runs[first[text]] = (own * factors[: len(own)]).sum() + np.uint64(counts[text])
    sizes = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    place = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    return mix(runs[place]), sizes


def _count(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                runs, _ = shingles(data, offsets, size)
                total += np.bincount((runs % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        for chunk in range(COUNTERS // CHUNK):
            own = total[chunk * CHUNK : (chunk + 1) * CHUNK]
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([own.tobytes()])], names=["chunk", "counts"])

    return count


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            totals[chunk] = totals.get(chunk, 0) + np.frombuffer(counts, dtype=np.int64)
    for chunk, counts in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([counts.tobytes()])], names=["chunk", "counts"])


def count_shingles(texts: DataFrame, size: int = SHINGLE_WORDS) -> np.ndarray:
    """How often n-grams occur in the whole corpus, by hash, in a table of fixed size."""
    schema = "chunk int, counts binary"
    added = texts.mapInArrow(_count(size), schema).repartition(COUNTERS // CHUNK, "chunk").mapInArrow(_add, schema)
    total = np.zeros(COUNTERS, dtype=np.int64)
    for row in added.collect():  # COUNTERS numbers, whatever the corpus holds
        total[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, dtype=np.int64)
    return total


def signatures(tokens: np.ndarray, frequent_from: int, percent: int = MIN_PERCENT, classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of a set, given as sorted tokens: those from ``frequent_from`` on count as frequent.

    Any two sets whose Jaccard similarity is ``percent`` or more share a key,
    and among these one at which they share no more tokens than the second
    result says, for either of them.
    """
    n = len(tokens)
    shared = -(-percent * n // 100)  # tokens that any similar set has in common with this one
    prefix = tokens[: n - shared + 1]
    n_rare = int(np.searchsorted(prefix, np.uint64(frequent_from)))
    # A small set may share too few tokens for two in one class, and a large one
    # would have too many pairs. Similar sets differ in size, so those close to
    # the limit have keys of both kinds.
    single = len(prefix) if shared <= classes or n * 100 >= MAX_PAIRED * percent else n_rare
    keys, rests = [prefix[:single]], [n - np.arange(single)]
    if n_rare < len(prefix) and n <= MAX_PAIRED:
        longer = tokens[n_rare : n - shared + 1 + classes]
        kind = mix(longer) % np.uint64(classes)
        for k in range(classes):
            at = np.flatnonzero(kind == k)
            one, other = np.triu_indices(len(at), 1)
            keys.append(mix(mix(longer[at[one]]) + longer[at[other]]))
            # Up to one token of each other class may be shared before.
            rests.append(n - n_rare - at[one] + classes - 1)
    return np.concatenate(keys), np.concatenate(rests).astype(np.int32)


def _split(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct values of each text, which has ``sizes`` consecutive ones."""
    ends = np.cumsum(sizes)
    return [np.unique(values[end - n : end]) for end, n in zip(ends.tolist(), sizes.tolist(), strict=True)]


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """One bit per bucket of hashes: whether the number of tokens in it is odd.

    Every token that only one of two sets has changes one bit, so the bitmaps of
    two sets differ in no more bits than the sets do in tokens. A bitmap is
    BITMAP_WORDS long or that times a power of two.
    """
    bits = 64 * BITMAP_WORDS
    while bits < 2 * len(tokens):
        bits *= 2
    odd = np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(size: int):
    """The size of each set, two sums of hashes that only equal sets share, and its bitmap."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for row, data, offsets in blocks(texts):
                sets = _split(*shingles(data, offsets, size))
                bitmaps = [bitmap(s) for s in sets]
                prints = [np.array([mix(s + np.uint64(k)).sum() if len(s) else 0 for s in sets], dtype=np.uint64) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(p.view(np.int64)) for p in prints),
                        lists(np.concatenate(bitmaps), np.array([len(b) for b in bitmaps])),
                    ],
                    names=["doc_id", "n_shingles", "print1", "print2", "bitmap"],
                )

    return describe


def _wanted(batch: pa.RecordBatch, flags: np.ndarray) -> pa.RecordBatch:
    """The rows whose ``bit`` is set in ``flags``, eight of which share a byte."""
    bit = batch["bit"].to_numpy()
    return batch.filter(pa.array((flags[bit >> 3] >> (bit & 7) & 1).astype(bool)))


def _index(size: int, percent: int, levels: np.ndarray, frequent: int, flags: np.ndarray):
    """Index entries of the texts that ``flags`` holds; ``levels`` has the binary logarithm of each counter."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _wanted(batch, flags)
            for row, data, offsets in blocks(batch["text"]):
                runs, sizes = shingles(data, offsets, size)
                # The frequency goes into the highest bits, so that rare n-grams sort first.
                tokens = levels[(runs % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << _HASH_BITS | runs >> (np.uint64(64) - _HASH_BITS)
                sets = _split(tokens, sizes)
                keys, rests = zip(*(signatures(s, frequent << int(_HASH_BITS), percent) if len(s) else (s, s) for s in sets), strict=True)
                n_keys = [len(k) for k in keys]
                nodes = np.repeat(batch["doc_id"].slice(row, len(sets)).to_numpy(), n_keys)
                n = np.repeat(np.array([len(s) for s in sets], dtype=np.int32), n_keys)
                columns = nodes, n, np.concatenate(keys).view(np.int64), np.concatenate(rests).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "n", "key", "rest"])

    return index


def _sets(size: int, flags: np.ndarray):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _wanted(batch, flags)
            for row, data, offsets in blocks(batch["text"]):
                found = _split(*shingles(data, offsets, size))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(found)), lists(np.concatenate(found).view(np.int64), np.array([len(s) for s in found]))],
                    names=["doc_id", "shingles"],
                )

    return sets


def _bit(column: str):
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).cast("int")


def _with_bit(texts: DataFrame) -> DataFrame:
    return texts.where("doc_id is not null").withColumn("bit", _bit("doc_id"))


def _filter_of(ids: DataFrame) -> np.ndarray:
    """A table of FILTER_BITS flags, as bytes, that holds all ``ids``, and few others unless there are millions."""
    bits = ids.select(_bit(ids.columns[0]).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, bit & 63)")).alias("flags")).toPandas()
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[words["word"].to_numpy(dtype=np.int64)] = words["flags"].to_numpy(dtype=np.int64)
    return table.view(np.uint8)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _possible(n: str, rest: str, other_n: str, other_rest: str, percent: int) -> Column:
    """Whether two sets that meet at a key can be similar enough if it is the first at which they do."""
    n, rest, other_n, other_rest = map(F.col, (n, rest, other_n, other_rest))
    return F.least(rest, other_rest) * (100 + percent) >= (n + other_n) * percent


def differing_bits(one: Column, other: Column) -> Column:
    """The number of bits in which two bitmaps differ; the longer one is folded to the length of the other."""
    least = F.lit(BITMAP_WORDS)
    short = sum(F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(BITMAP_WORDS))
    words = F.least(F.size(one), F.size(other))

    def word(bits: Column, i: Column) -> Column:
        return F.aggregate(F.sequence(i, F.size(bits) - 1, words), F.lit(0).cast("bigint"), lambda folded, j: folded.bitwiseXOR(bits[j]))

    long = F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), lambda n, i: n + F.bit_count(word(one, i).bitwiseXOR(word(other, i))))
    return F.when((F.size(one) == least) & (F.size(other) == least), short).otherwise(long)


def _close(n: str, bits: str, other_n: str, other_bits: str, percent: int) -> Column:
    """Whether two sets can be similar enough, by the number of bits in which their bitmaps differ."""
    return differing_bits(F.col(bits), F.col(other_bits)) * (100 + percent) <= (F.col(n) + F.col(other_n)) * (100 - percent)


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts + 1).astype(np.uint8)


def _postings(texts: DataFrame, size: int, percent: int, levels: np.ndarray, frequent: int, flags: np.ndarray) -> DataFrame:
    return _with_bit(texts).mapInArrow(_index(size, percent, levels, frequent, flags), "node bigint, n int, key bigint, rest int")


def _apart_entries(entries: DataFrame, percent: int, path: str) -> DataFrame:
    """Index entries at which texts of different components can meet, with the number of ``members`` of their key.

    Enough of a text must be left at an entry for the smallest text of the key.
    """
    least = entries.groupBy("key").agg(F.min("n").alias("n_least"))
    near = _stored(entries.join(least, "key").where(_possible("n", "rest", "n_least", "rest", percent)).select("key", "node", "n", "rest", "component"), f"{path}_near")
    keys = near.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("members"))
    return _stored(near.join(keys.where("least != most").select("key", "members"), "key"), f"{path}_mixed")


def _pairs_apart(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that meet in ``entries`` and can be similar enough."""
    one, other = (entries.select("key", *(F.col(c).alias(f"{c}_{k}") for c in ("node", "n", "rest", "component"))) for k in "ab")
    pairs = one.join(other, "key").where((F.col("component_a") < F.col("component_b")) & _possible("n_a", "rest_a", "n_b", "rest_b", percent))
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))


def apart_pairs(texts: DataFrame, labels: DataFrame, size: int, percent: int, path: str) -> DataFrame:
    """Pairs (a, b) of the nodes in ``labels`` that can be similar enough and have different components.

    ``labels`` has the columns ``node`` and ``component``. The nodes are indexed by the
    frequencies among themselves.
    """
    flags = _filter_of(labels.select("node"))
    own = _with_bit(texts).mapInArrow(lambda batches: (_wanted(b, flags) for b in batches), "doc_id bigint, text string, bit int")
    levels = _levels(count_shingles(own.select("text"), size))
    entries = _stored(_postings(texts, size, percent, levels, _NEVER_FREQUENT, flags).join(labels, "node"), f"{path}_entries")
    return _pairs_apart(_apart_entries(entries, percent, path), percent)


def _similar(texts: DataFrame, pairs: DataFrame, size: int, percent: int, path: str) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough, compared in full."""
    wanted = _filter_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    found = _with_bit(texts).mapInArrow(_sets(size, wanted), "doc_id bigint, shingles array<bigint>")
    sets = _stored(found, f"{path}_sets")
    one, other = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    both = pairs.join(one, "a").join(other, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    similar = both.where(shared * 100 >= (F.size("set_a") + F.size("set_b") - shared) * percent)
    links = _stored(similar.select("a", "b"), path)
    remove_output(texts.sparkSession, f"{path}_sets")
    return links


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
) -> DataFrame:
    """Group texts that are connected by links of ``percent`` Jaccard similarity or more.

    One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct runs of
    ``size`` words; a shorter text is one run), and ``component_id``, the
    smallest id that is reachable by links. Words are separated by white space
    and compared without regard to the case of A-Z. NULL texts and texts
    without words are linked with nothing. Rows without an id get no
    component; rows that share an id are one node, with a text each.
    """
    spark = docs.sparkSession
    root = new_output_dir(spark, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = count_shingles(texts.select("text"), size)
    levels = _levels(counts)
    frequent = int(np.ceil(np.log2(max(FREQUENT_LEAST, FREQUENT_SHARE * counts.mean()))))
    same = ["n_shingles", "print1", "print2"]
    described = _stored(texts.mapInArrow(_describe(size), f"doc_id bigint, {', '.join(f'{c} bigint' for c in same)}, bitmap array<bigint>"), f"{root}/described")
    distinct = described.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"), F.min("bitmap").alias("bitmap"))
    distinct = _stored(distinct, f"{root}/distinct")

    # One text of each group of copies is indexed. A few copies may pass the
    # filter too; they are linked like any others.
    # ``rest`` limits what two sets can share if a key is the first at which they meet.
    flags = _filter_of(distinct.select("node"))
    postings = _postings(texts, size, percent, levels, frequent, flags)
    by_key = Window.partitionBy("key")
    least = F.min(F.struct("node", "n", "rest")).over(by_key)
    members = F.xxhash64(F.count("*").over(by_key), F.bit_xor(F.xxhash64("node")).over(by_key))
    met = postings.select("node", "n", "rest", least.alias("pivot"), F.max("node").over(by_key).alias("last"), (F.count("*").over(by_key) > 2).alias("crowded"), members.alias("key"))
    # Near copies share many keys that nobody else has. Keys with the same members bring the same
    # texts together, so they become one, with the widest limits of them all.
    meeting = _stored(
        met.where("last != pivot.node and node != pivot.node")
        .groupBy("key", "node", F.col("pivot.node").alias("pivot"))
        .agg(F.min("n").alias("n"), F.max("rest").alias("rest"), F.min("pivot.n").alias("n_pivot"), F.max("pivot.rest").alias("rest_pivot"), F.max("crowded").alias("crowded")),
        f"{root}/meeting",
    )

    def linked(pairs: DataFrame, step: str) -> DataFrame:
        """The pairs (a, b) that are similar enough, compared in full if their bitmaps allow it."""
        nodes = [distinct.select(F.col("node").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("bitmap").alias(f"bitmap_{k}")) for k in "ab"]
        close = pairs.distinct().join(nodes[0], "a").join(nodes[1], "b").where(_close("n_a", "bitmap_a", "n_b", "bitmap_b", percent))
        return _similar(texts, _stored(close.select("a", "b"), f"{root}/pairs_{step}"), size, percent, f"{root}/links_{step}")

    def with_components(pairs: DataFrame, labels: DataFrame) -> DataFrame:
        ends = [labels.select(F.col("node").alias(k), F.col("component").alias(f"component_{k}")) for k in "ab"]
        return pairs.join(ends[0], "a").join(ends[1], "b")

    def merged(labels: DataFrame, links: DataFrame, step: str) -> DataFrame:
        """``labels`` after ``links`` join whole components, of which there are fewer than texts."""
        between = with_components(links, labels).select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
        wholes = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("whole"))
        return _stored(labels.join(wholes, "component", "left").select("node", F.coalesce("whole", "component").alias("component")), f"{root}/labels_{step}")

    # Each text is compared with the first of all texts that it meets, then with
    # the first one of every key unless they are connected by now.
    with_pivot = meeting.where(_possible("n", "rest", "n_pivot", "rest_pivot", percent)).select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    first = connected_components(linked(with_pivot.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "first"))
    labels = distinct.select("node").join(first, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    labels = _stored(labels, f"{root}/labels_first")
    apart = with_components(with_pivot.distinct(), labels).where("component_a != component_b").select("a", "b")
    labels = merged(labels, linked(apart, "pivots"), "pivots")

    # Texts that meet but aren't connected yet are compared with another one of them, and in the end with each other.
    open_ = meeting.where("crowded").select("key", "node", "n", "rest")
    for step in range(1, PIVOTS + 1):
        labelled = open_.join(labels, "node")
        mixed = labelled.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
        open_ = _stored(labelled.join(mixed.select("key"), "key"), f"{root}/open_{step}")
        if open_.isEmpty():
            break
        if step < PIVOTS:
            one, other = (open_.select("key", *(F.col(c).alias(f"{c}_{k}") for c in ("node", "n", "rest", "component"))) for k in "ab")
            turn = F.struct(F.xxhash64(F.lit(step), "node_a"), "node_a")
            one = one.groupBy("key").agg(F.min_by(F.struct("node_a", "n_a", "rest_a", "component_a"), turn).alias("pivot")).select("key", "pivot.*")
            pairs = one.join(other, "key").where((F.col("component_a") != F.col("component_b")) & _possible("n_a", "rest_a", "n_b", "rest_b", percent))
            pairs = pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        else:
            left = _apart_entries(open_, percent, f"{root}/left")
            pairs, crowd = _pairs_apart(left.where(F.col("members") <= FEW), percent), left.where(F.col("members") > FEW)
            if not crowd.isEmpty():
                pairs = pairs.union(apart_pairs(texts, crowd.select("node", "component").distinct(), size, percent, f"{root}/apart"))
        links = linked(pairs, str(step))
        labels = merged(labels, links, str(step))
        open_ = open_.drop("component")

    groups = distinct.select(*same, "node").join(labels, "node").select(*same, F.col("component").alias("component_id"))
    return described.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of distinct word 5-grams and the group of near duplicates that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame, duplicates: Callable[[DataFrame], DataFrame] = near_duplicates) -> DataFrame:
    """``docs`` with the row of the smallest id left of each group of near duplicates."""
    others = duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, docs["doc_id"] == others["_other"], "left_anti")
