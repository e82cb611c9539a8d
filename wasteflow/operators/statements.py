"""Replays of a change feed whose statements are audited or take effect as a whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.operators.ordered import running_sum
from wasteflow.sources.snapshots import stored


class StatementError(RuntimeError):
    """A statement of a strict replay breaks a rule."""


def limit_effects(start_keys: DataFrame, judged: DataFrame) -> DataFrame:
    """``judged`` with ``effect`` (whether a row sets or removes a load) and ``delta``, how it moves their number.

    ``judged`` is the de-duplicated feed (upper-case op) with ``accepted``. An
    accepted INSERT or UPDATE sets its load, present or not, and an accepted
    DELETE removes a present one; rejected rows change nothing.
    """
    known = judged.join(start_keys.select("collection_id", F.lit(True).alias("_start")).distinct(), "collection_id", "left")
    before = Window.partitionBy("collection_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    sets, removes = F.col("accepted") & F.col("op").isin("INSERT", "UPDATE"), F.col("accepted") & (F.col("op") == "DELETE")
    last = F.last(F.when(sets, True).when(removes, False), ignorenulls=True).over(before)
    rows = known.withColumn("_present", F.coalesce(last, F.col("_start"), F.lit(False)) & F.col("collection_id").isNotNull())
    delta = F.when(sets & ~F.col("_present"), 1).when(removes & F.col("_present"), -1).otherwise(0)
    return rows.withColumn("effect", sets | (removes & F.col("_present"))).withColumn("delta", delta).drop("_start", "_present")


def limit_audit(start_keys: DataFrame, judged: DataFrame) -> DataFrame:
    """One audit row per statement of a feed whose changes were ``accepted`` or not (see ``limit_effects``).

    Columns: statement_id, operation (of the lowest seq), rows_affected,
    rows_rejected, count_before (NULL for the first statement) and count_after.
    Statements are in order of their highest seq.
    """
    statements = limit_effects(start_keys, judged).groupBy("statement_id").agg(
        F.max("seq").alias("last_seq"), F.min_by("op", "seq").alias("operation"), F.count_if("effect").alias("rows_affected"),
        F.count_if(~F.col("accepted")).alias("rows_rejected"), F.sum("delta").alias("delta"),
    )
    chained = running_sum(statements, [], ["last_seq"], "delta", "_sum")
    after = start_keys.agg(F.count_distinct("collection_id")).scalar() + F.col("_sum")
    is_first = F.col("last_seq") == statements.agg(F.min("last_seq")).scalar()
    return chained.select(
        "statement_id", "operation", "rows_affected", "rows_rejected",
        F.when(~is_first, after - F.col("delta")).cast("bigint").alias("count_before"), after.cast("bigint").alias("count_after"),
    )


def strict_replay(start_keys: DataFrame, changes: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Decide which statements of a feed apply, when one failing row undoes its whole statement.

    ``changes`` is the de-duplicated feed with upper-case op; ``rules`` names
    conditions over its columns that a row to be stored must meet (NULL counts as
    not met). Statements apply in order of their smallest seq, their rows by seq.
    INSERT also fails if its key is present, and any op but INSERT, UPDATE and
    DELETE fails. UPDATE and DELETE of an absent key do nothing.

    Returns each change with ``stmt_seq``, ``rule`` (the first that it breaks),
    ``applied`` (whether its statement does) and ``effective``.

    Whether a key is present depends on the statements before. All are first taken
    to apply; then they are judged again by what follows from that, until none
    changes. Each pass settles at least one more statement, and nearly all are
    settled after a few, since few statements share a key with an aborted one.
    """
    kept = [c for c in changes.columns if c != "collection_id"]
    broken = F.coalesce(*(F.when(~F.coalesce(ok, F.lit(False)), name) for name, ok in rules.items()))
    first = changes.groupBy("statement_id").agg(F.min("seq").alias("stmt_seq"))
    rows = (
        changes.withColumn("_broken", broken).join(first, "statement_id")
        .join(start_keys.select("collection_id", F.lit(True).alias("_start")).distinct(), "collection_id", "left")
        .select("collection_id", *kept, "stmt_seq", "_broken", F.coalesce("_start", F.lit(False)).alias("_start"), F.lit(True).alias("applied"))
    )
    rows = stored(rows)
    own = Window.partitionBy("collection_id", "statement_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("collection_id").orderBy("stmt_seq", "seq").rowsBetween(Window.unboundedPreceding, -1)
    is_in = F.when(F.col("op") == "INSERT", True).when(F.col("op") == "DELETE", False)
    # A statement sees its own rows even if a later one of them will undo it.
    present = F.coalesce(F.last(is_in, ignorenulls=True).over(own), F.last(F.when(F.col("applied"), is_in), ignorenulls=True).over(earlier), F.col("_start"))
    rule = (
        F.when(~F.coalesce(F.col("op").isin("INSERT", "UPDATE", "DELETE"), F.lit(False)), "op_known")
        .when((F.col("op") == "INSERT") | ((F.col("op") == "UPDATE") & F.col("_present")), F.coalesce("_broken", F.when((F.col("op") == "INSERT") & F.col("_present"), "pk_collection_id")))
    )
    while True:
        judged = rows.withColumn("_present", present & F.col("collection_id").isNotNull()).withColumn("rule", rule)
        failed = judged.where("rule is not null").select("statement_id", F.lit(True).alias("_failed")).distinct()
        again = judged.join(failed, "statement_id", "left").withColumn("_applies", F.col("_failed").isNull())
        again = stored(again)
        if again.where("_applies != applied").isEmpty():
            break
        rows = again.withColumn("applied", F.col("_applies")).drop("_present", "rule", "_failed", "_applies")
    effective = F.col("applied") & ((F.col("op") == "INSERT") | F.col("_present"))
    return again.withColumn("effective", effective).select("collection_id", *kept, "stmt_seq", "rule", "applied", "effective")


def statement_results(start_keys: DataFrame, replayed: DataFrame) -> DataFrame:
    """Per statement of a strict replay: applied, failed_seq, rows_affected and count_after."""
    effect = F.when(F.col("effective") & (F.col("op") == "INSERT"), 1).when(F.col("effective") & (F.col("op") == "DELETE"), -1).otherwise(0)
    statements = replayed.groupBy("statement_id").agg(
        F.min("stmt_seq").alias("stmt_seq"), F.bool_and("applied").alias("applied"), F.min(F.when(F.col("rule").isNotNull(), F.col("seq"))).alias("failed_seq"),
        F.count_if("effective").alias("rows_affected"), F.sum(effect).alias("delta"),
    )
    chained = running_sum(statements, [], ["stmt_seq"], "delta", "_sum")
    after = start_keys.agg(F.count_distinct("collection_id")).scalar() + F.col("_sum")
    return chained.select("statement_id", "applied", "failed_seq", "rows_affected", after.cast("bigint").alias("count_after"))


def raise_first(replayed: DataFrame) -> None:
    """Raise ``StatementError`` for the first change, in the order of the replay, that breaks a rule."""
    broken = replayed.where("rule is not null").agg(F.min(F.struct("stmt_seq", "seq", "statement_id", "rule")).alias("first")).first()["first"]
    if broken is not None:
        raise StatementError(f"statement {broken.statement_id} breaks {broken.rule} at seq {broken.seq}")


def known_in(changes: DataFrame, **parents: DataFrame) -> DataFrame:
    """``changes`` with a flag ``<column>_known`` for each column whose value the parent table holds."""
    flagged = lambda df, item: df.join(item[1].select(item[0], F.lit(True).alias(f"{item[0]}_known")).distinct(), item[0], "left")
    return reduce(flagged, parents.items(), changes)
