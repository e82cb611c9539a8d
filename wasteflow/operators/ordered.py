"""Running sums in a fixed order without sending a whole group to one task.

``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in one task;
with a hot key (one plant or collector holding a third of the rows) that task
becomes the whole job. Here the rows are range-partitioned on (key, order)
into balanced slices instead. Each slice sums its own rows; a key that
continues from earlier slices then gets the sum of its rows in those slices
added as an offset. Only the first key of a slice can continue from an earlier
slice, so the offset table has fewer rows than there are slices and is
broadcast with a bound that does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.sources.snapshots import stored


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    value: str | Column,
    out: str,
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up to this row.

    ``order`` must be unique within a key (for example a sequence number) so
    that the result is deterministic. With ``inclusive=False`` the row itself
    is left out (0 for the first row of a key).
    """
    n = _slices(df, slices)
    v = F.col(value) if isinstance(value, str) else value
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The slice of a row depends on the range boundaries, which Spark samples
    # from the input; the sample can differ between two evaluations when the
    # input comes from a shuffle. The sliced rows are therefore written
    # once, and both the local sums and the offsets are read from that copy.
    local = stored(
        df.withColumn("_v", v)
        .repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", F.sum("_v").over(w))
    )
    totals = local.groupBy("_slice", *keys).agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        totals.withColumn("_off", F.sum("_t").over(before))
        .where(F.col("_off").isNotNull())
        .select("_slice", *keys, "_off")
    )
    # At most one continuing key per slice: the table is bounded by the slice count.
    joined = local.join(F.broadcast(offsets), ["_slice", *keys], "left")
    total = F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))
    if not inclusive:
        total = total - F.coalesce(F.col("_v"), F.lit(0))
    return joined.withColumn(out, total).drop("_v", "_slice", "_local", "_off")


def serial_numbers(
    df: DataFrame, order: list[str | Column], out: str = "serial", start: int = 1, slices: int | None = None
) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ``order`` with no gaps, without a global window."""
    numbered = running_sum(df, [], order, F.lit(1).cast("bigint"), out, slices=slices)
    return numbered.withColumn(out, (F.col(out) + F.lit(start - 1)).cast("bigint"))
