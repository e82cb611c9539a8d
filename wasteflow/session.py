"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime and splits skewed join partitions;
# the session zone is pinned so timestamp arithmetic is reproducible.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume; returns the session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and every table a job writes live below it, so they survive
    the loss of an executor. The setting is read from the session; a job never
    invents a machine-local folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder "
            "(HDFS, S3, ...) before running wasteflow jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


_made: set[str] = set()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    path = f"{shared_root(spark)}/wasteflow/{job}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


@contextmanager
def folders_made() -> Iterator[list[str]]:
    """A list that gets the folders from ``new_output_dir`` made inside the ``with`` block, at its end."""
    before, made = set(_made), []
    yield made
    made.extend(sorted(_made - before))


def remove_output(spark: SparkSession, path: str) -> None:
    """Delete a folder of interim results that nothing will read again.

    Only folders from ``new_output_dir``, or below one, of the same process can be
    deleted.
    """
    if not any(path == made or path.startswith(f"{made}/") for made in _made):
        raise ValueError(f"{path} wasn't made by this process")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.discard(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that are no longer referenced.

    It does so when the driver collects its garbage, which a driver with free
    memory may put off until the executors' disks are full.
    """
    gc.collect()
    spark._jvm.System.gc()
