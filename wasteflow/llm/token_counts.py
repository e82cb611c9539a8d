"""Count the tokens of texts without producing token ids.

A byte-pair tokenizer first cuts a text into pre-tokens (a word with the space
before it, a number, a run of signs) and then splits each on its own. Texts
repeat their pre-tokens, so each distinct one is split once; a text's count is
the sum of the counts of its pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TOKENS = 512
# Distinct pre-tokens that a Python worker remembers from one task to the next.
REMEMBERED = 1_000_000
ROWS = 500

# How byte-level tokenizers cut a text; the second form does the same to ASCII texts, and faster.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ASCII_PRE_TOKENS = r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"


def is_byte_level(spec: dict) -> bool:
    """Whether the tokenizer cuts texts by PRE_TOKENS and changes nothing else."""
    pre = spec.get("pre_tokenizer") or {}
    plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
    return bool(plain) and not spec.get("normalizer") and spec["model"]["type"] == "BPE" and not spec["model"].get("dropout")


@lru_cache(maxsize=1)
def token_counter(spec: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, for a tokenizer given as the text of its JSON file."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for every core already
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    parsed = json.loads(spec)

    def whole(texts: list[str]) -> list[int]:
        return [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not is_byte_level(parsed):
        return whole
    added = [x["content"] for x in parsed.get("added_tokens") or []]
    cut, cut_ascii = regex.compile(PRE_TOKENS).findall, re.compile(ASCII_PRE_TOKENS).findall
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        # An added token such as <|endoftext|> is found before a text is cut.
        odd = [any(a in text for a in added) for text in texts]
        pieces = [[] if o else (cut_ascii if text.isascii() else cut)(text) for text, o in zip(texts, odd, strict=True)]
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set(chain.from_iterable(pieces)).difference(known))
        known.update(zip(new, whole(new), strict=True))
        return [whole([text])[0] if o else sum(map(known.__getitem__, own)) for text, own, o in zip(texts, pieces, odd, strict=True)]

    return count


def count_tokens(text: str | Column, tokenizer_path: str) -> Column:
    """Number of tokens of a string column, without begin, end or padding tokens; 0 for NULL.

    ``tokenizer_path`` is a tokenizer's JSON file on the driver; its content
    goes to the tasks, so the executors needn't have the file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    @F.arrow_udf("bigint")
    def counts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = token_counter(spec)
        for texts in columns:
            found = [count([x or "" for x in texts.slice(row, ROWS).to_pylist()]) for row in range(0, len(texts), ROWS)]
            yield pa.array(list(chain.from_iterable(found)), pa.int64())

    return counts(text)


def add_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", limit: int = MAX_TOKENS) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``; columns of these names are replaced."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(text).cast("bigint"), "n_tokens": count_tokens(text, tokenizer_path)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return add_token_counts(docs, path).drop("text")
