"""Align the tokens that two tokenizers give for the same texts.

Both cut a text into byte ranges. Where a token of each ends at the same byte,
the text falls into groups that mean the same in both vocabularies, and the two
tokens that end there are linked. How often a link occurs in the whole corpus
tells how far an id of one vocabulary can stand for an id of the other.

Corpora are full of copies, so texts are first brought together by their whole
content. Each distinct text is cut and aligned once, its links count once per
copy, and the results go back to all copies.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.llm.token_counts import PRE_TOKENS, is_byte_level
from wasteflow.llm.wordarrays import lists
from wasteflow.session import new_output_dir

# Words that a Python worker remembers from one task to the next, and texts handled at once.
REMEMBERED, ROWS = 400_000, 256
# The most pairs of ids whose counts every task gets; rarer ones are joined by a shuffle.
COMMON_PAIRS = 1 << 20

_SPACE = "\u2581"
# A word with the white space before it: tokens don't go on from one word to the next.
_WORDS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


def _byte_level(spec: dict) -> tuple[Callable, list[bytes]]:
    """The encoder of a byte-level tokenizer, whose special tokens are plain text, and the bytes of its tokens."""
    from tiktoken import Encoding

    vocabulary = spec["model"]["vocab"]
    merges = (x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"])
    merged = [vocabulary[one + other] for one, other in merges]
    if not is_byte_level(spec) or merged != sorted(merged):
        raise ValueError("the first tokenizer must be a byte-level one whose ids are in the order of its merges")
    alphabet, special = byte_level_alphabet(), {x["content"] for x in spec.get("added_tokens") or []}
    ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    encode = Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda words: list(map(encode, words)), spelled


def _pieces(model: bytes) -> tuple[Callable, list[bytes]]:
    """The encoder of a SentencePiece model and the bytes of its pieces."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i).replace(_SPACE, " ") for i in range(processor.get_piece_size())]
    spelled = [bytes([int(p[1:-1], 16)]) if processor.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
    # A letter in front keeps the model from adding a space of its own to a word.
    letter = len(processor.encode("x"))
    return lambda words: [ids[letter:] for ids in processor.encode([f"x{word}" for word in words], num_threads=1)], spelled


class Vocabulary:
    """A vocabulary and the words that it has cut so far, their ids one behind the other."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.token_bytes = np.array(list(map(len, spelled)))
        self.forget()

    def forget(self) -> None:
        self.ids, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> np.ndarray:
        """Cut new words; returns for each whether its tokens give it back."""
        found = self.encode(words)
        self.sizes = np.r_[self.sizes, np.array(list(map(len, found)), dtype=np.int64)]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.int64)]
        return np.array([b"".join(map(self.spelled.__getitem__, ids)) == word.encode() for word, ids in zip(words, found, strict=True)], dtype=bool)

    def of(self, words: np.ndarray) -> np.ndarray:
        """The ids of words, given by their numbers."""
        own, begins = self.sizes[words], np.cumsum(self.sizes) - self.sizes
        return self.ids[np.arange(own.sum()) + np.repeat(begins[words] - (np.cumsum(own) - own), own)]


class Vocabularies:
    """Two vocabularies that cut the same texts; words repeat, so each distinct one is cut once."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        # White space that a token may hold behind a letter or sign, or join to the white space behind it.
        inside = {c for spelled in b.spelled for c in re.findall(r"(?<=\S)\s", spelled.decode(errors="ignore"))}
        others = (c for c in map(chr, range(0x80, 0x3001)) if c.isspace())
        self.as_whole = re.compile(f"[{re.escape(''.join(sorted(inside | set(others))))}]").search
        # An id as text with the sign that follows it: "," or, at the end of its part of a group, "|" for the first and ";" for the second.
        self.written = np.array([f"{i}{sign}" for v, end in ((a, "|"), (b, ";")) for sign in (",", end) for i in range(len(v.spelled))], dtype="S")
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.good = np.zeros(0, dtype=bool)
        self.a.forget()
        self.b.forget()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both for all texts, and their numbers per text; texts that either one doesn't give back have none."""
        if len(self.number) > REMEMBERED:
            self.forget()
        split = [[text] if self.as_whole(text) else _WORDS.findall(text) for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.number))
        self.number.update(zip(new, range(len(self.good), len(self.good) + len(new)), strict=True))
        self.good = np.r_[self.good, self.a.learn(new) & self.b.learn(new)]
        n_words = np.array(list(map(len, split)))
        words = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, n_words.sum())
        text = np.repeat(np.arange(len(texts)), n_words)
        kept = np.bincount(text, ~self.good[words], len(texts))[text] == 0
        words, text = words[kept], text[kept]
        n_a, n_b = (np.bincount(text, v.sizes[words], len(texts)).astype(np.int64) for v in (self.a, self.b))
        return self.a.of(words), n_a, self.b.of(words), n_b


@lru_cache(maxsize=1)
def vocabularies(spec: str, model: bytes) -> Vocabularies:
    """Both vocabularies, for a byte-level tokenizer's JSON and a SentencePiece model."""
    return Vocabularies(Vocabulary(*_byte_level(json.loads(spec))), Vocabulary(*_pieces(model)))


class Aligned(NamedTuple):
    """For a block of texts: tokens and groups of each, the digests of their groups, and a linked id pair for each group."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    digests: list[str]
    links: np.ndarray


def align(texts: list[str], known: Vocabularies) -> Aligned:
    """Cut texts by both vocabularies, and into groups where tokens of both end at the same byte."""
    a, n_a, b, n_b = known.encode([f" {text}" for text in texts])
    bytes_a, bytes_b = known.a.token_bytes, known.b.token_bytes
    # Texts stand one behind the other, so each text's end is the end of a group too.
    ends_a, ends_b = np.cumsum(bytes_a[a]), np.cumsum(bytes_b[b])
    last_a = np.flatnonzero(np.isin(ends_a, ends_b, assume_unique=True))
    last_b = np.searchsorted(ends_b, ends_a[last_a])
    # A group is written with its tokens of the first vocabulary before those of the second.
    closes_a, closes_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    closes_a[last_a], closes_b[last_b] = 1, 1
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    codes = np.zeros(len(a) + len(b), dtype=np.int64)
    codes[np.arange(len(a)) + np.r_[0, last_b + 1][group_a]] = a + closes_a * len(bytes_a)
    codes[np.arange(len(b)) + (last_a + 1)[group_b]] = b + closes_b * len(bytes_b) + 2 * len(bytes_a)
    ends = np.cumsum(n_a + n_b).tolist()
    # Shorter ids are filled up with zero bytes, which are taken out again.
    written = [known.written[codes[begin:end]].tobytes().replace(b"\0", b"") for begin, end in zip([0, *ends], ends, strict=False)]
    digests = [sha256(groups[:-1]).hexdigest() if groups else "" for groups in written]
    n_groups = np.diff(np.searchsorted(last_a, np.r_[0, np.cumsum(n_a)]))
    return Aligned(n_a, n_b, n_groups, digests, a[last_a] << 32 | b[last_b])


def _align_texts(spec: str, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(spec, model)
        for batch in batches:
            for row in range(0, len(batch), ROWS):
                part = batch.slice(row, ROWS)
                found = align(part["text"].to_pylist(), known)
                links = [np.unique(own, return_counts=True) for own in np.split(found.links, np.cumsum(found.n_groups)[:-1])]
                sizes = np.array([len(pairs) for pairs, _ in links])
                yield pa.RecordBatch.from_arrays(
                    [
                        part["text_key"], part["copies"], *(pa.array(n, pa.int64()) for n in (found.n_a, found.n_b, found.n_groups)), pa.array(found.digests),
                        lists(np.concatenate([pairs for pairs, _ in links]), sizes), lists(np.concatenate([n for _, n in links]), sizes),
                    ],
                    names=["text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"],
                )

    return run


_ALIGNED = (
    "text_key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"
)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _key(text: str):
    return F.unhex(F.sha2(F.col(text), 256))


def align_texts(texts: DataFrame, spec: str, model: bytes, text_col: str = "text") -> DataFrame:
    """Each distinct text of ``texts`` aligned once.

    ``text_key`` (SHA-256), ``copies``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups_sha256``, and the distinct linked id pairs (``a << 32 | b``) with how many ``times`` each
    occurs. NULL and empty texts are left out; texts that the tokens don't give
    back byte by byte have no tokens.
    """
    filled = texts.select(F.col(text_col).cast("string").alias("text")).where("text != ''")
    distinct = filled.groupBy("text").agg(F.count("*").alias("copies"))
    return distinct.select("text", _key("text").alias("text_key"), "copies").mapInArrow(_align_texts(spec, model), _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked in the corpus: ``pair``, ``count``, and whether it is the ``best`` of its second id."""
    linked = aligned.select("copies", F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
    counts = linked.agg(F.sum(F.col("copies") * F.col("times")).alias("count"))
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counts.groupBy(b.alias("b")).agg(F.max("count").alias("highest"))
    return counts.withColumn("b", b).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_documents(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well two vocabularies agree on each text.

    One row per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links to the id that its second id is
    linked with most often in the corpus), ``count_sum`` (corpus-wide counts of all
    links) and ``groups_sha256``. All are zero or empty for texts that are NULL,
    empty or not given back by the tokens. Both paths are files on the driver;
    their content goes to the tasks.
    """
    spark = docs.sparkSession
    root = new_output_dir(spark, "alignment")
    with open(tokenizer_path, encoding="utf-8") as one, open(model_path, "rb") as other:
        spec, model = one.read(), other.read()
    aligned = _stored(align_texts(docs, spec, model, text_col), f"{root}/texts")
    pairs = _stored(pair_counts(aligned), f"{root}/pairs")

    # No more than COMMON_PAIRS pairs can have at least this share of all links.
    common = pairs.where(F.col("count") * COMMON_PAIRS >= pairs.agg(F.sum("count")).scalar())
    links = aligned.select("text_key", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    counted = links.join(F.broadcast(common), "pair").unionByName(links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(pairs, "pair"))
    measures = counted.groupBy("text_key").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    per_text = aligned.drop("copies", "pairs", "times").join(measures, "text_key")
    ids = docs.select(F.col(id_col).alias("doc_id"), _key(text_col).alias("text_key"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return ids.join(per_text, "text_key", "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Agreement of a byte-level vocabulary and a SentencePiece one on every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return align_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
