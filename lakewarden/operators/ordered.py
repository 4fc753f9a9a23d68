"""Order-dependent building blocks that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
When one file holds a large share of all rows that task becomes the whole
job.  These helpers split each key's rows into time buckets, do the ordered
work inside (key, bucket) groups, and stitch buckets together through a
small per-(key, bucket) summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def previous_values(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value of the row before in key order.

    ``bucket`` must not decrease along ``order`` within a key (a day of the
    ordering timestamp, for instance).  The first row of a key gets nulls and
    ``_has_prev`` false.
    """
    key, order, values = list(key), list(order), list(values)
    b = "_bucket"
    d = df.withColumn(b, bucket)
    in_bucket = Window.partitionBy(*key, b).orderBy(*_cols(order))
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    d = d.withColumn("_prev_in", F.lag(packed).over(in_bucket)).withColumn("_rn", F.row_number().over(in_bucket))
    order_struct = F.struct(*[F.col(o) for o in order])
    tails = d.groupBy(*key, b).agg(F.max_by(packed, order_struct).alias("_tail"))
    across = Window.partitionBy(*key).orderBy(b)
    tails = tails.withColumn("_prev_tail", F.lag("_tail").over(across)).drop("_tail")
    d = d.join(tails, [*key, b], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_tail")).otherwise(F.col("_prev_in"))
    d = d.withColumn("_prev", prev).withColumn("_has_prev", F.col("_prev").isNotNull())
    for v in values:
        d = d.withColumn(prefix + v, F.col("_prev")[v])
    return d.drop("_prev_in", "_rn", "_prev_tail", "_prev", b)


def running_sum(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, bucket: Column, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one."""
    key, order = list(key), list(order)
    b = "_bucket"
    d = df.withColumn(b, bucket)
    in_bucket = Window.partitionBy(*key, b).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum(value).over(in_bucket))
    totals = d.groupBy(*key, b).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    d = d.join(totals, [*key, b], "left")
    return d.withColumn(out, F.col("_offset") + F.col("_local")).drop("_local", "_offset", b)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, spread: Sequence[str], buckets: int = 64
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, adding ``rank`` from 1.

    Rows are first ranked inside (group, hash of ``spread`` columns) so that
    no task holds a whole large group; only ``k`` rows per bucket reach the
    final ranking.  ``order`` must be a total order within a group.
    """
    group = list(group)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
    d = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    d = d.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return d.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def global_position(df: DataFrame, order: Sequence[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based place of each row in one total order over all rows.

    Rows are range-partitioned on the order, each partition numbers its own
    rows, and a per-partition offset (one row per partition, so its size is
    bounded by the partition count) shifts local numbers to global ones.
    The partition assignment is pinned by a reliable checkpoint so both
    uses see the same rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def position_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based place of each row in its group, however large the group is.

    All rows are placed in one total order that keeps groups together; a
    group's rows are then counted from its first place.
    """
    group = list(group)
    placed = global_position(df, [*_cols(group), *order], out)
    first = placed.groupBy(*group).agg(F.min(out).alias("_first"))
    return placed.join(first, group).withColumn(out, F.col(out) - F.col("_first") + 1).drop("_first")


def as_of_values(events: DataFrame, states: DataFrame, key: Sequence[str], time: str, value: str) -> DataFrame:
    """Add ``value`` to each event: that of the key's newest state at or before the event's ``time``, else null.

    Of states with equal ``time`` the greatest ``value`` counts.  Only the events and states of one day
    are ordered together; the last state of each day is handed on through
    one row per key and day, so a key with very many states or events is spread over its days.
    """
    key = list(key)
    both = events.withColumn("_event", F.lit(1)).unionByName(
        states.select(*key, time, F.col(value).alias("_state"), F.lit(0).alias("_event")), allowMissingColumns=True)
    both = both.withColumn("_day", F.to_date(time))
    days = both.groupBy(*key, "_day").agg(F.max(F.when(F.col("_event") == 0, F.struct(time, "_state"))).alias("_last"))
    earlier = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key, "_day", F.max("_last").over(earlier)["_state"].alias("_before"))
    in_day = Window.partitionBy(*key, "_day").orderBy(time, "_event", "_state").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_now", F.last("_state", ignorenulls=True).over(in_day)).where("_event = 1").join(days, [*key, "_day"])
    return found.withColumn(value, F.coalesce("_now", "_before")).drop("_event", "_state", "_day", "_now", "_before")
