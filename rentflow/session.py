"""Session settings the jobs rely on, and where durable intermediate data goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution with skew-join splitting,
# UTC session time, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "rentflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured for the jobs; clusters normally pass their own settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder; set ``fallback`` only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder; a local session without one gets a private folder.

    On a cluster executors can't share a folder of one machine, so there the
    setting must be there.
    """
    import tempfile

    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="rentflow-checkpoints-"))


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's durable intermediate tables, under the shared checkpoint folder."""
    import uuid

    return f"{shared_dir(spark).rstrip('/')}/rentflow-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used for narrow intermediates that several later steps read (the night's
    current leads, dedup candidates), so they are computed once and the
    lineage is cut: a lost executor re-reads the checkpoint instead of
    recomputing the chain.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
