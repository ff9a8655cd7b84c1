"""The delivery load as a stream: delivered files are loaded as they arrive.

A micro-batch only names the nights of its files.  These nights are loaded
again from all files landed for them, so a late or repeated file changes its
own night alone, and how files were batched never shows.  A file that can't be
read goes to quarantine and the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.plans.deliveries import delivery_load_job
from rentflow.sources.deliveries import landed_files, name_date
from rentflow.streaming.loads import landed


def stream_deliveries(spark: SparkSession, landing: str, properties: DataFrame, target: str, prefix: str, checkpoint: str) -> None:
    """Load the nights of all files that arrived under ``landing`` since the last run, then stop.

    ``landing`` holds the sites' folders.  A folder that isn't there yet is no
    error.  The tables are those of :func:`delivery_load_job`.
    """
    if not landed(spark, landing):
        return
    arrived = spark.readStream.text(landing, wholetext=True, recursiveFileLookup=True).select(name_date(F.col("_metadata.file_path")).alias("run_date"))

    def load(batch: DataFrame, number: int) -> None:
        nights = sorted(r[0] for r in batch.where("run_date is not null").distinct().collect())
        if nights:
            delivery_load_job(spark, landed_files(spark, landing, nights), properties, target, prefix, f"stream-{number}", nights)

    query = arrived.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
