"""Prepare the documents for training: each stage works on all that the one before kept.

Texts are first judged on their own (toxicity), then copies are removed, then
what repeats a benchmark, then secrets are masked, and last the sources are
mixed. Every stage is written before the next one reads it, so a lost executor
costs no more than the stage at hand. What a stage kept for itself on the shared
storage is deleted when the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wasteflow.llm.decontamination import drop_contaminated
from wasteflow.llm.jaccard_join import keep_one_of_each
from wasteflow.llm.secret_scan import redact
from wasteflow.llm.source_mix import mixed
from wasteflow.llm.toxicity import drop_toxic
from wasteflow.session import folders_made, new_output_dir, release_shuffles, remove_output

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Folders with interim results of the stage that ran last.
_interim: list[str] = []


def clean_up(spark: SparkSession) -> None:
    """Delete the interim results of the last stage, whose own result must have been written."""
    while _interim:
        remove_output(spark, _interim.pop())
    release_shuffles(spark)


def stage(function: Stage) -> Stage:
    """A stage that starts by cleaning up after the one before."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        clean_up(spark)
        with folders_made() as made:
            result = function(spark, docs, sf_dir)
        _interim.extend(made)
        return result

    return run_stage


@stage
def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@stage
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


@stage
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@stage
def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return redact(docs)


@stage
def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with the number of copies to train on."""
    return mixed(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    root = new_output_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        apply(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    clean_up(spark)
    return docs
