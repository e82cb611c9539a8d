"""Reject low-quality texts, with built-in column functions only.

Two kinds of rules. The base rules look at one text: too few words, or too many
of them in passages that it repeats. The other rule looks across texts: a line
that many distinct texts of one host share (menus, notices, footers) isn't
content. Such lines are taken out, and a text of which little is left is
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.session import new_output_dir

# Passages of this many words count as repeated; a power of two.
WINDOW_WORDS = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
# A line is boilerplate if more than this many distinct texts of its host have
# it, and more than this share of them.
MAX_TEXTS, MAX_TEXTS_SHARE = 20, 0.005
# A text is depleted if less than this share of the characters in its lines remains.
MIN_REMAINING = 0.3

_SPACES = r"[ \x09-\x0D]+"
# Stands for a host that is NULL.
_NO_HOST = "\x00"


def words(text: Column) -> Column:
    """Words of a text, split at ASCII white space."""
    return F.array_remove(F.split(text, _SPACES), "")


def _doubled(runs: Column, size: int, n_words: Column) -> Column:
    """Hashes of all runs of ``2 * size`` words, from those of all runs of ``size`` words."""
    later = F.slice(runs, size + 1, F.greatest(F.size(runs) - size, F.lit(0)))
    return F.slice(F.zip_with(runs, later, lambda one, next_: F.xxhash64(one, next_)), 1, F.greatest(n_words - (2 * size - 1), F.lit(0)))


def _repeated(windows: str, size: int) -> Column:
    """Number of words that lie in a window found twice or more."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.transform(
        F.array(ordered),
        lambda o: F.filter(o, lambda x, j: (F.get(o, j - 1)["h"] == x["h"]) | (F.get(o, j + 1)["h"] == x["h"])),
    )[0]
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached")),
        lambda a, i: F.struct((a["n"] + i + size - F.greatest(i, a["reached"])).alias("n"), (i + size).alias("reached")),
        lambda a: a["n"],
    )
    return F.when(_repeats(F.col(windows)), F.coalesce(covered, F.lit(0))).otherwise(0)


def _repeats(values: Column) -> Column:
    return F.size(F.array_distinct(values)) < F.size(values)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the figures that the base rules need; columns of these names are replaced.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``[#*$%&|<>]``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words``, words in 8-word windows found twice or more;
    ``base_failed``. A NULL text has no words.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    with_words = docs.withColumn("_words", words(text))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    counted = with_words.select(
        *(c for c in with_words.columns if c not in {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "_words"}),
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        lines.alias("_lines"),
    )
    n = F.col("n_words").cast("int")
    fours = counted.withColumn("_pairs", _doubled(F.col("_hashes"), 1, n)).withColumn("_fours", _doubled(F.col("_pairs"), 2, n))
    # Where no four words repeat, no eight do, and most texts end here.
    windowed = fours.withColumn("_windows", F.when(_repeats(F.col("_fours")), _doubled(F.col("_fours"), 4, n)).otherwise(F.array().cast("array<bigint>")))
    found = windowed.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": _repeated("_windows", WINDOW_WORDS).cast("bigint"),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return found.withColumn("base_failed", failed).drop("_hashes", "_lines", "_pairs", "_fours", "_windows")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Apply the base rules and the rule for lines that texts of a host share.

    One row per row of ``docs``: ``doc_id``, the statistics, ``n_shared_chars``
    (characters in shared lines) and ``kept``. Lines are compared without case
    and surrounding blanks. Copies of a text count once, so
    a text isn't rejected for having been stored several times. Texts without
    a host form a host of their own.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(host_col).cast("string"), F.lit(_NO_HOST)).alias("host"))
    lines = F.array_remove(F.transform(F.split(F.lower("text"), "\n"), F.btrim), "")
    described = text_statistics(
        named.withColumns({"row": F.monotonically_increasing_id(), "print": F.xxhash64("text"),
                           "lines": F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("n")))})
    ).drop("text")
    path = new_output_dir(docs.sparkSession, "quality_rules")
    described.write.parquet(path)  # read several times; also keeps the row numbers
    stored = docs.sparkSession.read.schema(described.schema).parquet(path)

    each = stored.select("row", "host", "print", F.inline("lines"))
    texts = each.select("host", "line", "print").distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
    hosts = stored.select("host", "print").distinct().groupBy("host").agg(F.count("*").alias("all_texts"))
    shared = (
        texts.where(F.col("texts") > MAX_TEXTS).join(hosts, "host")
        .where(F.col("texts") > F.col("all_texts") * MAX_TEXTS_SHARE).select("host", "line")
    )
    removed = each.join(shared, ["host", "line"]).groupBy("row").agg(F.sum("n").alias("n_shared_chars"))
    all_chars = F.aggregate("lines", F.lit(0), lambda n, x: n + x["n"])
    return (
        stored.withColumn("all_chars", all_chars).drop("lines", "print", "host").join(removed, "row", "left").drop("row")
        .withColumn("n_shared_chars", F.coalesce("n_shared_chars", F.lit(0)).cast("bigint"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("all_chars") - F.col("n_shared_chars") >= F.col("all_chars") * MIN_REMAINING))
        .drop("all_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document, and whether it stays in the corpus."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
