"""Positions, running sums and tiles over a whole table without a single task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  Here the rows are range-partitioned on the sort keys instead, each
partition is sorted locally, and the partition sizes (a tiny table: one row per
partition and group) are turned into offsets that are broadcast back:

1. ``repartitionByRange`` on (group keys, sort keys) and ``sortWithinPartitions``;
2. the partitioned rows are checkpointed to the shared checkpoint folder so that
   partition numbers and local order are stable for the two passes that follow,
   and survive the loss of an executor;
3. pass one counts rows (and sums the measure) per partition and group;
4. pass two numbers the rows of each partition and adds the offsets.

Groups (``group`` keys) are meant for a few large groups, such as the saved
dashboard selections; the offset table has at most ``partitions + groups`` rows.
Sort keys should end in a unique column so that ties are broken the same way
every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from albaran.session import checkpoint_root

_PID = "_rk_pid"
_SEQ = "_rk_seq"


def _sort_column(key: str | Column, descending: bool) -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def rank_rows(
    df: DataFrame,
    order: list[tuple[str, bool]],
    group: list[str] | None = None,
    measure: str | None = None,
    position: str = "posicion",
    size: str = "n",
    running: str = "acumulado",
    total: str = "total",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each group in the given order, the
    group ``size`` and, when ``measure`` is given, the ``running`` sum of the
    measure over positions 1..position and the group ``total``.

    ``order`` lists (column, descending) pairs; the last one should be unique.
    """
    group = list(group or [])
    spark = df.sparkSession
    checkpoint_root(spark)
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + [_sort_column(c, d) for c, d in order]
    # Without an explicit count the range exchange uses the session's shuffle
    # partitions and adaptive execution may merge small ones; partition ids are
    # taken after the exchange, so they describe the final layout either way.
    ranged = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)

    laid_out = (
        ranged
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )

    aggs = [F.count(F.lit(1)).alias("_rk_cnt"), F.min(_SEQ).alias("_rk_first")]
    if measure:
        aggs.append(F.sum(measure).alias("_rk_sum"))
    stats = laid_out.groupBy(_PID, *group).agg(*aggs)
    before = W.partitionBy(*group).orderBy(_PID).rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy(*group)
    offsets = stats.select(
        _PID,
        *group,
        "_rk_first",
        F.coalesce(F.sum("_rk_cnt").over(before), F.lit(0)).alias("_rk_off"),
        F.sum("_rk_cnt").over(whole).alias(size),
        *(
            [
                F.sum("_rk_sum").over(before).alias("_rk_sum_off"),
                F.sum("_rk_sum").over(whole).alias(total),
            ]
            if measure
            else []
        ),
    )

    # The offsets table holds one row per (partition, group) pair.
    joined = laid_out.join(F.broadcast(offsets), [_PID, *group], "inner")
    out = joined.withColumn(position, F.col("_rk_off") + (F.col(_SEQ) - F.col("_rk_first")) + 1)
    if measure:
        local = W.partitionBy(_PID, *group).orderBy(_SEQ).rowsBetween(W.unboundedPreceding, 0)
        running_local = F.sum(measure).over(local)
        out = out.withColumn(
            running,
            F.when(F.col("_rk_sum_off").isNull(), running_local).otherwise(running_local + F.col("_rk_sum_off")),
        )
    return out.drop(_PID, _SEQ, "_rk_first", "_rk_off", "_rk_sum_off")


def tile(position: Column, size: Column, k: int) -> Column:
    """NTILE(k) from a 1-based position in a group of ``size`` rows: ``k``
    consecutive groups whose sizes differ by at most one, larger ones first."""
    q = F.floor(size / k)
    rem = size - q * k
    cut = rem * (q + 1)
    first_branch = F.floor((position - 1) / (q + 1)) + 1
    second_branch = rem + F.floor((position - 1 - cut) / F.when(q > 0, q).otherwise(F.lit(1))) + 1
    return F.when(position <= cut, first_branch).otherwise(second_branch).cast("int")


def running_sum_with_peers(
    df: DataFrame,
    value: str,
    group: list[str] | None = None,
    running: str = "acumulado",
    total: str = "total",
) -> DataFrame:
    """Sum of ``value`` over the rows whose value is at least this row's
    (peers included), per group, and the group total.

    Rows are first reduced to one per distinct (group, value) so that a value
    shared by many rows cannot pile up in one task; the running sum runs over
    the distinct values and is joined back.
    """
    group = list(group or [])
    distinct_values = df.groupBy(*group, value).agg(F.sum(value).alias("_pv_sum"))
    ranked = rank_rows(
        distinct_values,
        order=[(value, True)],
        group=group,
        measure="_pv_sum",
        position="_pv_pos",
        size="_pv_n",
        running=running,
        total=total,
    ).select(*group, value, running, total)
    return df.join(ranked, [*group, value], "inner")
