"""Find passwords, keys and other secrets in texts.

Secrets with a known form are found by pattern. Others have no form, but they
look random: two Markov models of characters, one of random strings and one of
ordinary words and identifiers, say how likely each would have written a long
run of characters, and a run that fits the first far better counts as a secret.
How much better is learned from secrets of known form that the models haven't seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds with a known form, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# A run is a secret if it scores as high as all but this share of the examples held out.
MISSED = 0.02
# The least score where there is no such example; each step from one character
# to the next is then, on average, exp(3) times likelier in a random string.
DEFAULT_SCORE = 3.0
# Documents from which the two models learn, about.
SAMPLE_ROWS = 20_000

_N = len(SYMBOLS)
_CODES = np.full(256, -1, dtype=np.int64)
_CODES[[ord(c) for c in SYMBOLS]] = np.arange(_N)
Span = tuple[int, int, int]


class Randomness(NamedTuple):
    """Both models as one: the log-likelihood ratio of each step, and the least mean ratio of a secret."""

    ratios: np.ndarray
    least: float

    def score(self, run: str) -> float:
        steps = _steps(run)
        return float(self.ratios[steps].mean()) if len(steps) else 0.0


def known_secrets(text: str) -> list[Span]:
    """(start, number of its kind, end) of the secrets that have a known form."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    for run in RUN.finditer(text):  # every long hexadecimal number lies in such a run
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, run.start(), run.end()) if m.end() - m.start() >= MIN_HEX]
    return sorted(found)


def _steps(text: str) -> np.ndarray:
    """Numbers of the pairs of neighbouring characters that are both among SYMBOLS."""
    codes = _CODES[np.frombuffer(text.encode(), dtype=np.uint8)]
    return (codes[:-1] * _N + codes[1:])[(codes[:-1] >= 0) & (codes[1:] >= 0)]


def _value(secret: str) -> str:
    """The secret without the name in front of it, as in password=..., which isn't random."""
    return re.split(r"[\s:=\"']", secret)[-1]


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of characters in the values of known secrets (1), and in all other text (0).

    Other long runs count as neither, since they may be secrets too.
    """
    counts = np.zeros((2, _N * _N), dtype=np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            text, reached = text or "", 0
            for start, _, end in known_secrets(text):
                counts[0] += np.bincount(_steps(RUN.sub(" ", text[reached:start])), minlength=_N * _N)
                counts[1] += np.bincount(_steps(_value(text[start:end])), minlength=_N * _N)
                reached = max(reached, end)
            counts[0] += np.bincount(_steps(RUN.sub(" ", text[reached:])), minlength=_N * _N)
    for kind in (0, 1):
        seen = np.flatnonzero(counts[kind])
        yield pa.RecordBatch.from_arrays(
            [pa.array([kind] * len(seen), pa.int32()), pa.array(seen.astype(np.int32)), pa.array(counts[kind][seen])], names=["random", "step", "n"]
        )


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each step, from counts in ordinary (0) and random strings (1).

    Without any example, random strings have all characters equally likely.
    """
    smoothed = counts.reshape(2, _N, _N) + np.array([0.5, 2.0])[:, None, None]
    logs = np.log(smoothed / smoothed.sum(axis=2, keepdims=True))
    return (logs[1] - logs[0]).ravel()


def learn_randomness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_ROWS) -> Randomness:
    """Fit both models to about ``rows`` texts, in which the secrets of known form are the examples of random strings.

    A fifth of the texts is held out, and sets the least score of a secret. It is
    never below zero, where a run is as likely in ordinary text.
    """
    share = min(1.0, rows / max(1, docs.count()))
    number = F.xxhash64(F.lit("secrets"), id_col)
    sample = docs.where(F.pmod(number, F.lit(1 << 30)) < int(share * (1 << 30)))
    held_out = F.pmod(F.xxhash64(number), F.lit(5)) == 0
    texts = F.col(text_col).cast("string")
    counted = sample.where(~held_out).select(texts).mapInArrow(_count_steps, "random int, step int, n bigint")
    counts = np.zeros((2, _N * _N))
    for row in counted.groupBy("random", "step").agg(F.sum("n").alias("n")).collect():  # two tables of fixed size at most
        counts[row.random, row.step] = row.n
    model = Randomness(log_ratios(counts), DEFAULT_SCORE)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_value(text[start:end]) for text in batch.column(0).to_pylist() if text for start, _, end in known_secrets(text)]
            scores = [model.score(value) for value in found if RUN.fullmatch(value)]
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64())], names=["score"])

    scores = sample.where(held_out).select(texts).mapInArrow(score, "score double")
    least = scores.agg(F.percentile_approx("score", MISSED)).first()[0]
    return model if least is None else model._replace(least=max(0.0, least))


def find_in(text: str, model: Randomness) -> list[Span]:
    """Secrets of known form, and random runs that don't overlap them, ordered by start."""
    known = known_secrets(text)
    random = [
        (m.start(), 3, m.end())
        for m in RUN.finditer(text)
        if not any(start < m.end() and m.start() < end for start, _, end in known) and model.score(m.group()) >= model.least
    ]
    return sorted(known + random)


def secrets(text: str | Column, model: Randomness) -> Column:
    """Array of (kind, start, end) in code points, ends exclusive; empty for NULL."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_in(x or "", model)] for x in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the secrets found in it: numbers by kind, and where they stand."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = docs.select("doc_id", secrets("text", learn_randomness(docs)).alias("found"))
    number = {f"n_{kind}": _number(F.col("found"), kind) for kind in KINDS}
    known = F.filter("found", lambda s: s["kind"] != "random")
    return spans.withColumns(number | {"base_sha256": F.sha2(_joined(known), 256), "spans": _joined(F.col("found"))}).drop("found")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; all rows and columns stay."""
    model = learn_randomness(docs, id_col, text_col)

    @F.arrow_udf("string")
    def cover(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, reached = [], 0
            for start, _, end in find_in(text or "", model):
                parts += [text[reached:start], mask] if start >= reached else []
                reached = max(reached, end)
            out.append("".join([*parts, text[reached:]]) if reached else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, cover(F.col(text_col).cast("string")))
