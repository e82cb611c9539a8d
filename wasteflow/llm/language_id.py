"""Identify the languages of texts, also where a text changes its language.

Each word gets a score for each language from the trigrams of its letters; the
word's script leaves only languages that are written in it. The likeliest
sequence of languages is then found over the whole text, where each change of
language costs a penalty, so that a single foreign-looking word doesn't split a
sentence. Runs of words with the same language form the text's spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.llm.letterwords import N_SCRIPTS, LetterWords
from wasteflow.llm.samples import remainder, sample_by_class
from wasteflow.llm.wordarrays import blocks, lists, mix

UNDETERMINED = "und"
# Log-likelihood that a change of language costs.
SWITCH_PENALTY = 12.0
# Documents of each language from which its model learns, about.
SAMPLE_ROWS = 3_000
# Trigrams are counted by hash, in this many places for each language.
PLACES = 1 << 16
# A language can have words in a script if at least this share of its letters is written in it.
MIN_SCRIPT_SHARE = 0.001
# Word scores held at once while looking for the best sequence.
MAX_SCORES = 8_000_000


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # log-likelihood by place and language
    scripts: np.ndarray  # 0 where the language is written in the script, else a large negative number
    prior: np.ndarray


def _trigrams(words: LetterWords) -> tuple[np.ndarray, np.ndarray]:
    """Place of the trigram around each letter, in order, and the letters' positions."""
    padded = np.r_[np.uint32(0), words.letters, np.uint32(0)].astype(np.uint64)
    # The letters of two texts may touch.
    at = np.flatnonzero(words.letters)
    codes = (padded[at] << np.uint64(42)) ^ (padded[at + 1] << np.uint64(21)) ^ padded[at + 2]
    return (mix(codes) % np.uint64(PLACES)).astype(np.int64), at


def _count(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((len(languages), PLACES), dtype=np.int64)
        scripts = np.zeros((len(languages), N_SCRIPTS), dtype=np.int64)
        for batch in batches:
            labels = np.array([languages.index(x) for x in batch["label"].to_pylist()], dtype=np.int64)
            for row, data, offsets in blocks(batch["text"]):
                words = LetterWords(data, offsets)
                places, at = _trigrams(words)
                own = labels[row + np.searchsorted(words.offsets, at, side="right") - 1]
                grams += np.bincount(own * PLACES + places, minlength=grams.size).reshape(grams.shape)
                of_word = labels[row + np.searchsorted(words.offsets, words.starts, side="right") - 1]
                scripts += np.bincount(of_word * N_SCRIPTS + words.scripts(), words.ends - words.starts, scripts.size).astype(np.int64).reshape(scripts.shape)
        both = np.c_[grams, scripts]
        language, place = np.nonzero(both)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(both[language, place])], names=["language", "place", "n"]
        )

    return count


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model to about ``rows`` texts of each language; rows without a label or an id teach nothing."""
    named = labelled.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("string").alias("label")
    )
    frequency = {r["label"]: r["count"] for r in named.groupBy("label").count().collect()}
    languages = sorted(frequency)
    counts = np.zeros((len(languages), PLACES + N_SCRIPTS))
    if languages:
        counted = sample_by_class(named, "label", "id", rows).select("text", "label").mapInArrow(_count(languages), "language int, place int, n bigint")
        table = counted.groupBy("language", "place").agg(F.sum("n").alias("n")).toPandas()  # PLACES rows for each language at most
        counts[table["language"], table["place"]] = table["n"]
    grams, scripts = counts[:, :PLACES] + 0.1, counts[:, PLACES:]
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    written = share >= MIN_SCRIPT_SHARE
    written[:, ~written.any(axis=0)] = True  # no language is known for the script, so none is ruled out
    total = np.array([frequency[x] for x in languages], dtype=float)
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32).copy(),
        np.where(written, 0, -1e4).T.astype(np.float32),
        np.log(total / max(total.sum(), 1)).astype(np.float32),
    )


def word_scores(words: LetterWords, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word in each language."""
    places, at = _trigrams(words)
    if not len(at):
        return np.zeros((0, len(model.languages)), dtype=np.float32)
    return np.add.reduceat(model.trigrams[places], np.searchsorted(at, words.starts)) + model.scripts[words.scripts()]


def best_sequence(scores: np.ndarray, first: np.ndarray, prior: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Number of each word's language in the likeliest sequence of its text.

    ``first`` has the number of each text's first word. All texts advance by a
    word at a time together, the longest ones in front.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = first[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")  # texts with a word at each step
    stays = np.ones(scores.shape, dtype=bool)  # whether the word before has the same language
    leader = np.zeros(len(scores), dtype=np.int16)  # else, which language it has
    last = np.zeros(len(sizes), dtype=np.int64)
    value = np.broadcast_to(prior, (len(sizes), len(prior))).copy()
    for step in range(steps):
        n = active[step]
        if n < len(value):
            last[n : len(value)] = value[n:].argmax(axis=1)
            value = value[:n]
        at = begins[:n] + step
        if step:
            top = value.max(axis=1, keepdims=True)
            leader[at] = value.argmax(axis=1)
            value = value - top
            stays[at] = value >= -penalty
            value = np.maximum(value, np.float32(-penalty))
        value = value + scores[at]
    last[: len(value)] = value.argmax(axis=1)
    labels = np.zeros(len(scores), dtype=np.int16)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at, own = begins[:n] + step, last[:n]
        labels[at] = own
        last[:n] = np.where(stays[at, own], own, leader[at])
    return labels


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> Iterator[pa.Array]:
    """(language, score, spans) of texts, for groups of them that fit in memory."""
    group: list[tuple[np.ndarray, ...]] = []
    for _, data, offsets in blocks(texts):
        words = LetterWords(data, offsets)
        text = np.searchsorted(words.first, np.arange(len(words)), side="right") - 1
        group.append((word_scores(words, model), words.starts - words.offsets[text], words.ends - words.offsets[text], np.diff(words.first)))
        if sum(x[0].size for x in group) > MAX_SCORES:
            yield _label(group, model, penalty)
            group = []
    if group:
        yield _label(group, model, penalty)


def _label(group: list[tuple[np.ndarray, ...]], model: LanguageModel, penalty: float) -> pa.Array:
    scores, starts, ends, sizes = (np.concatenate(x) for x in zip(*group, strict=True))
    first, n, k = np.r_[0, np.cumsum(sizes)], len(sizes), len(model.languages)
    names = pa.array([*model.languages, UNDETERMINED], pa.string())
    labels = best_sequence(scores, first, model.prior, penalty) if k else np.zeros(len(starts), dtype=np.int16)
    text = np.repeat(np.arange(n), sizes)
    letters = np.bincount(text * max(k, 1) + labels, ends - starts, n * max(k, 1)).reshape(n, -1)
    total = letters.sum(axis=1)
    best = np.where((total > 0) & (k > 0), letters.argmax(axis=1), k)
    begins = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])][: len(labels)])
    closing = np.r_[begins[1:], len(labels)][: len(begins)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[begins].astype(np.int32)), pa.array(ends[closing].astype(np.int32)), names.take(pa.array(labels[begins].astype(np.int64)))],
        names=["start", "end", "lang"],
    )
    share = np.where(best < k, letters.max(axis=1) / np.maximum(total, 1), 0.0)
    return pa.StructArray.from_arrays(
        [names.take(pa.array(best)), pa.array(share), lists(spans, np.bincount(text[begins], minlength=n))], names=["lang", "score", "spans"]
    )


def identify(text: str | Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """Struct of ``lang``, ``score`` and ``spans`` for a string column.

    ``lang`` has the most letters of the text, ``score`` is their share, and
    ``spans`` are the runs of one language: start and end in code points, end
    exclusive. A text that is NULL or has no letter gets ``und``, 0 and no spans.
    """

    @F.arrow_udf("struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>")
    def languages(texts: pa.Array) -> pa.Array:
        found = list(_predict(texts, model, penalty))
        return pa.concat_arrays(found) if found else _label([(np.zeros((0, len(model.languages)), np.float32), *[np.zeros(0, np.int64)] * 3)], model, penalty)

    return languages(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels stays unused, to measure the accuracy with."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.size("found.spans").alias("n_spans"))
