"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.llm.wordarrays import LETTERS_AND_DIGITS, Words, blocks, lists, mix

_STEPS = 1 << 30
# Texts are compared by the least values that so many hash functions give their word
# pairs; only texts that agree in a whole band of these are compared.
_HASHES, _BAND = 64, 4


def sample_by_class(rows: DataFrame, class_col: str, id_col: str, size: int) -> DataFrame:
    """About ``size`` rows of each class, or all of a smaller class.

    A row is chosen by the hash of its id, so a rerun chooses the same ones.
    Classes must be few: their shares become part of the plan.
    """
    counts = rows.groupBy(class_col).count().collect()
    keep: Column = F.lit(False)
    share = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(_STEPS))
    for row in counts:
        keep = F.when(F.col(class_col) == F.lit(row[0]), share < int(_STEPS * min(1.0, size / row["count"]))).otherwise(keep)
    return rows.where(keep)


def remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the id as text modulo ``parts``; splits rows into folds that never change."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def sketches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text of a block, the least value of its word pairs under each hash function.

    The share of equal values estimates the share of word pairs that two texts have in common.
    """
    words = Words(data, offsets, LETTERS_AND_DIGITS)
    filled = words.counts() > 0
    least = np.zeros((len(filled), _HASHES), dtype=np.uint64)
    if filled.any():
        following = np.r_[words.hashes[1:], np.uint64(0)]
        following[words.first[1:][filled] - 1] = 0  # the last word of a text has none
        pairs = mix(words.hashes ^ mix(following))
        for k, factor in enumerate(mix(np.arange(1, _HASHES + 1)) | np.uint64(1)):
            hashed = pairs * factor
            least[filled, k] = np.minimum.reduceat(hashed ^ (hashed >> np.uint64(32)), words.first[:-1][filled])
    return least


def first_of_copies(least: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether no earlier text of the same class has about half of a text's word pairs or more."""
    numbers, first = np.arange(len(least)), np.ones(len(least), dtype=bool)
    for start in range(0, _HASHES, _BAND):
        keys = mix(classes.astype(np.uint64) + np.uint64(1))
        for k in range(start, start + _BAND):
            keys = mix(keys ^ least[:, k])
        _, begin, place = np.unique(keys, return_index=True, return_inverse=True)
        earliest = begin[place]
        first &= (earliest == numbers) | ((least == least[earliest]).mean(axis=1) < 0.5)
    return first


def one_of_each_copy(sample: DataFrame, class_col: str) -> DataFrame:
    """``sample`` with one text of each group of exact or near copies in a class.

    For bounded samples only: the driver compares a sketch of every text.
    ``sample`` has ``id``, ``text``, a whole number as class and a distinct ``row``.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                least = sketches(data, offsets)
                columns = [batch[name].slice(row, len(least)) for name in ("id", "row", "class")]
                values = lists(least.ravel().view(np.int64), np.full(len(least), _HASHES))
                yield pa.RecordBatch.from_arrays([*columns, values], names=["id", "row", "class", "least"])

    texts = sample.select("id", "row", F.col(class_col).cast("bigint").alias("class"), "text")
    found = texts.mapInArrow(sketch, "id bigint, row bigint, class bigint, least array<bigint>").toArrow().sort_by([("id", "ascending"), ("row", "ascending")]).combine_chunks()
    least = np.array(found["least"].combine_chunks().flatten()).view(np.uint64).reshape(-1, _HASHES)
    kept = found.select(["row"]).filter(pa.array(first_of_copies(least, found["class"].to_numpy())))
    return sample.join(F.broadcast(sample.sparkSession.createDataFrame(kept, "row bigint")), "row")
