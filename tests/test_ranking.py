"""Exact numbering inside groups, including one group holding a third of all rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from rentflow.operators.ranking import rank_within


def test_rank_within_equals_row_number_with_a_hot_group(spark):
    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997).alias("g"),
        (F.col("id") * 7919 % 100003).alias("v"), F.col("id"))
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "16")
    try:
        got = rank_within(df, ["g"], ["v", "id"], name="r").select("g", "id", "r").collect()
    finally:
        spark.conf.set(key, before)
    expected = df.select("g", "id", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")).alias("r"))
    assert not diff(got, expected.collect())
