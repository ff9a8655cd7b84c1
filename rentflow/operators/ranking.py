"""Exact ranking inside groups that may be very large.

``row_number`` over ``Window.partitionBy(group)`` sorts a whole group inside
one task, so one hot group (a busy day, a placeholder key) would stall the
stage.  :func:`rank_within` gives the same numbers while spreading a hot group
over many tasks:

1. range-partition the rows on ``(group, order)``; Spark samples the keys, so
   a large group is split across several partitions;
2. number rows inside each ``(partition, group)`` slice, which is bounded by
   the partition size;
3. count rows per slice (a small table: partitions x groups present), turn
   the counts into running offsets per group in partition order;
4. add the offset of the slice to each row's local number.

The partition id is read once and written with the rows (a reliable
checkpoint), because both the slice counts and the local numbers must see
the same partition of every row: adaptive execution may coalesce the
range-partitioned output differently for each reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.session import materialize


def rank_within(df: DataFrame, group: list[str], order: list[Column | str],
                name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row inside its group by ``order``.

    ``order`` must make rows unique within a group for the numbering to be
    deterministic (append a key column as a final tie-breaker).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols)
    tagged = materialize(ranged.withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *group).orderBy(*order_cols)
    tagged = tagged.withColumn("_local", F.row_number().over(local_w))
    slices = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_cnt"))
    off_w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_off", F.coalesce(F.sum("_cnt").over(off_w), F.lit(0))).drop("_cnt")
    out = tagged.join(slices, ["_pid", *group])
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off")
