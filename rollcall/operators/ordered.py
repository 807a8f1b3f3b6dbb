"""Order-dependent helpers that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task; one scripted character can own a large share of the feed. These
helpers window per ``(key, bucket)`` instead, where ``bucket`` is a coarse
time slot that rises with the order column, and stitch neighbouring buckets
together through a per-bucket summary that has at most one row per
``(key, bucket)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import checkpointed


def time_bucket(ts: Column, width: str = "1 hour") -> Column:
    """Slot of ``ts`` of the given width; rises with ``ts``."""
    return F.window(ts, width).start


def neighbour_in_key(df: DataFrame, key: list[str], order: str, bucket: str,
                     cols: list[str], prefix: str, following: bool = False,
                     drop_copies: bool = False) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the previous (or next) row of the key.

    Rows are ordered by ``order`` within ``key``; ``bucket`` must not decrease
    along ``order``. With ``drop_copies``, rows repeating the previous row's
    ``order`` value are dropped (landed copies of the same frame).
    The first (last) row of a key gets nulls.
    """
    order_col = F.col(order).desc() if following else F.col(order).asc()
    w = Window.partitionBy(*key, bucket).orderBy(order_col)
    local = df.select("*", F.lag(F.col(order)).over(w).alias("_nb_order"),
                      *[F.lag(F.col(c)).over(w).alias(f"_nb_{c}") for c in cols])
    # Edge row of each (key, bucket) in walking order, carried into the next
    # bucket. It is taken from the windowed rows, which are already clustered
    # by (key, bucket), so the input is shuffled and computed once.
    pick = F.min_by if following else F.max_by
    edge = local.groupBy(*key, bucket).agg(
        pick(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_edge"))
    bw = Window.partitionBy(*key).orderBy(F.col(bucket).desc() if following else F.col(bucket).asc())
    carry = edge.select(*key, bucket, F.lag("_edge").over(bw).alias("_carry"))
    if drop_copies:
        local = local.where(F.col("_nb_order").isNull() | (F.col("_nb_order") != F.col(order)))
    joined = local.join(carry, [*key, bucket], "left")
    first_in_bucket = F.col("_nb_order").isNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first_in_bucket, F.col(f"_carry.{c}")).otherwise(F.col(f"_nb_{c}")).alias(prefix + c)
          for c in cols])


def least_from(asked: DataFrame, facts: DataFrame, key: list[str], at: str, value: str, out: str,
               width: str = "1 hour") -> DataFrame:
    """As-of join forwards: ``asked`` with the least ``value`` among the key's facts at or after ``at``.

    ``facts`` has ``key``, ``at`` and ``value``; ``out`` is null where no fact is
    left. Rows of both sides are walked together from the latest to the earliest,
    per (key, time slot); a summary with one row per slot carries the least value
    of later slots, so no task holds all rows of a busy key.
    """
    rows = asked.withColumns({"_value": F.lit(None).cast(facts.schema[value].dataType), "_fact": F.lit(False)}).unionByName(
        facts.select(*key, at, F.col(value).alias("_value"), F.lit(True).alias("_fact")), allowMissingColumns=True)
    rows = rows.withColumn("_slot", time_bucket(F.col(at), width))
    slots = rows.groupBy(*key, "_slot").agg(F.min("_value").alias("_least"))
    later = Window.partitionBy(*key).orderBy(F.col("_slot").desc()).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(*key, "_slot", F.min("_least").over(later).alias("_later"))
    # a range frame takes in facts at the very same time
    within = Window.partitionBy(*key, "_slot").orderBy(F.col(at).desc()).rangeBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_within", F.min("_value").over(within)).where(~F.col("_fact"))
    return found.join(slots, [*key, "_slot"]).select(*asked.columns, F.least("_within", "_later").alias(out))


def running_total(df: DataFrame, value: str, order: str, bucket: str, out: str) -> DataFrame:
    """Global running sum of ``value`` in ``order``, computed per bucket.

    Each bucket sums its own rows; a window over the per-bucket totals (one
    row per bucket, so bounded by the time span, not by the data) gives each
    bucket its starting offset.
    """
    totals = df.groupBy(bucket).agg(F.sum(value).alias("_bucket_total"))
    offsets = totals.select(
        bucket,
        F.coalesce(F.sum("_bucket_total").over(
            Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    w = Window.partitionBy(bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(offsets, bucket, "left")
            .withColumn(out, F.col("_offset") + F.sum(value).over(w))
            .drop("_offset"))


def positions(df: DataFrame, order: list[str], group: list[str] | None = None,
              out: str = "position", slices: int | None = None) -> DataFrame:
    """0-based position of each row in ``order`` (within ``group``), distributed.

    Rows are range-partitioned on ``group + order`` into ``slices`` and sorted
    within each slice; a row's position is the number of its group's rows in
    earlier slices (from a table with one row per slice and group) plus its
    offset inside its slice. No task ever holds more than one slice. The sliced
    rows are stored first, so that both uses see the same slices.
    ``order`` should be unique within a group; ties get distinct positions.
    """
    group = group or []
    keys = [*group, *order]
    if slices is None:
        slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(slices, *keys).sortWithinPartitions(*keys)
                          .withColumn("_slice", F.spark_partition_id())
                          .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ranged.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_idx").alias("_first"))
    before = counts.select(
        "_slice", *group, "_first",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*group).orderBy("_slice")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return (ranged.join(before, ["_slice", *group], "left")
            .withColumn(out, (F.col("_before") + F.col("_idx") - F.col("_first")).cast("bigint"))
            .drop("_slice", "_idx", "_first", "_before"))
