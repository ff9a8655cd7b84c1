"""Structured Streaming loads over a landing folder of nightly extract files.

Files land as Parquet under ``landing`` (any layout; a ``run_date=...``
folder per night is typical).  Each load is a file stream with
``trigger(availableNow=True)``: it processes whatever arrived since the last
run and stops, so a scheduler can start it nightly and a restart resumes
from the checkpoint.  A micro-batch of spend or CRM files only names its
nights; these are computed again from all their landed files and replaced, so
results never depend on how files were batched.  A run takes up the files that
were there when it began, so a night it has loaded once holds them all and
isn't loaded again for its later batches.  Operations snapshots are
merged by their extract time.  A file seen twice changes nothing and a late
file updates only its own nights.  Having no new files is not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentflow.functions.parse import key_date
from rentflow.operators import ops as OPS
from rentflow.operators import spend as SP
from rentflow.session import materialize
from rentflow.sinks.tables import create_table, overwrite_partitions, replace_slices

OPS_METRICS = [*OPS.OPS_INT_METRICS.values(), *OPS.OPS_DECIMAL_METRICS]


def landed(spark: SparkSession, landing: str) -> bool:
    """Whether the landing folder exists yet (before the first delivery it may not)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(landing)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Makes ``folder`` where it does not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _run(stream: DataFrame | None, handle, checkpoint: str, files_per_trigger: int | None) -> None:
    if stream is None:
        return
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _read(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int | None) -> DataFrame | None:
    if not landed(spark, landing):
        return None
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _by_night(load):
    """A batch handler that calls ``load`` with the nights of a batch, each night once in a run."""
    loaded = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        nights = list({r[0] for r in batch.select("run_date").distinct().collect()} - loaded)
        if nights:
            load(nights)
            loaded.update(nights)

    return handle


def spend_fact_schema_like(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "run_date date, DateKey int, PropertyKey bigint, VendorKey bigint, "
                                     "Spend decimal(18,4), DataSource int")


def stream_spend_load(spark: SparkSession, landing: str, schema: StructType, properties: DataFrame,
                      fact_table: str, fact_path: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Load the nights of newly landed spend export files into ``fact_table`` (source 3).

    Several files may hold spend of one night, date, property and vendor, so
    a night is summed over all of its landed files.  Rejected rows go to
    ``<fact_table>_quarantine``, kept under ``<fact_path>_quarantine``.
    """
    rejects_table = f"{fact_table}_quarantine"
    create_table(spark, fact_table, fact_path, spend_fact_schema_like(spark), ["run_date"])
    active = properties.select("PropertyKey", "IsActive").cache()

    def load(nights: list) -> None:
        raw = spark.read.schema(schema).parquet(landing).where(F.col("run_date").isin(nights))
        replace_slices(spark, fact_table, SP.spend_load_rows(raw, active), "run_date", nights)
        rejects = SP.spend_load_rejects(raw, active)
        create_table(spark, rejects_table, f"{fact_path}_quarantine", rejects, ["run_date"])
        replace_slices(spark, rejects_table, rejects, "run_date", nights)

    _run(_read(spark, landing, schema, files_per_trigger), _by_night(load), checkpoint, files_per_trigger)


def ops_state_like(spark: SparkSession) -> DataFrame:
    ints = ", ".join(f"{m} int" for m in OPS.OPS_INT_METRICS.values())
    decs = ", ".join(f"{m} decimal(18,2)" for m in OPS.OPS_DECIMAL_METRICS)
    return spark.createDataFrame([], f"run_date date, PropertyKey bigint, {ints}, {decs}, DataSource int, "
                                     "_extract string, _asof date")


def stream_ops_load(spark: SparkSession, landing: str, schema: StructType, properties: DataFrame,
                    fact_table: str, fact_path: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Load newly landed operations snapshot files into ``fact_table`` (source 4).

    The table keeps each row's extract timestamp and as-of date, so the
    latest snapshot wins across batches exactly as within one.
    """
    create_table(spark, fact_table, fact_path, ops_state_like(spark), ["run_date"])
    active = properties.where(F.col("IsActive") == 1).select("PropertyKey").cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = OPS.typed_ops(batch).join(active, "PropertyKey", "left_semi").select(
            "run_date", "PropertyKey", *OPS_METRICS, F.lit(OPS.OPS_DATA_SOURCE).cast("int").alias("DataSource"),
            "_extract", "_asof")
        nights = t.select("run_date").distinct()
        current = spark.table(fact_table).join(nights, "run_date", "left_semi")
        both = current.unionByName(t)
        best = both.groupBy("run_date", "PropertyKey").agg(
            F.max(F.struct("_extract", "_asof", *OPS_METRICS, "DataSource")).alias("_b"))
        merged = best.select("run_date", "PropertyKey", *[F.col(f"_b.{c}").alias(c) for c in OPS_METRICS],
                             F.col("_b.DataSource").alias("DataSource"), F.col("_b._extract").alias("_extract"),
                             F.col("_b._asof").alias("_asof")).checkpoint(eager=True)
        overwrite_partitions(spark, fact_table, merged)

    _run(_read(spark, landing, schema, files_per_trigger), handle, checkpoint, files_per_trigger)


def ops_fact(state: DataFrame) -> DataFrame:
    """The operations fact columns of the streaming state table."""
    return state.select("run_date", "PropertyKey", *OPS_METRICS, "DataSource")


CRM_TABLES = ("crm_leads", "crm_opportunities", "crm_tasks", "crm_campaigns", "crm_campaign_members")


def leasing_fact_like(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "run_date date, DateKey int, PropertyKey bigint, Leads int, Visits int, "
                                     "NewLeases int, AttributedNewLeases int, UnattributedLeases int, DataSource int")


def crm_nights_fact(spark: SparkSession, landing_root: str, schemas: dict[str, StructType], nights: list, properties: DataFrame,
                    vendors: DataFrame) -> DataFrame:
    """The CRM leasing fact of the given nights, reading only those nights' landed files."""
    from rentflow.operators import campaigns as CA
    from rentflow.operators import crm as CRM
    from rentflow.operators import crm_load as CL
    from rentflow.operators import identity as ID

    t = {name: spark.read.schema(schemas[name]).parquet(f"{landing_root}/{name}").where(F.col("run_date").isin(nights))
         for name in CRM_TABLES}
    current = materialize(CRM.latest_leads(t["crm_leads"]).drop("Description"))
    outcomes = ID.classify_outcomes(current, properties)
    resolved = CA.resolve_vendor(t["crm_leads"], t["crm_campaigns"], vendors)
    touches = CL.crm_touches(current, t["crm_opportunities"], t["crm_tasks"], resolved)
    summary = CL.summarize_leasing(outcomes, current, t["crm_opportunities"], t["crm_tasks"], touches)
    return CL.leasing_fact(summary).withColumn("run_date", key_date("DateKey")).select(
        "run_date", "DateKey", "PropertyKey", "Leads", "Visits", "NewLeases", "AttributedNewLeases",
        "UnattributedLeases", "DataSource")


def stream_crm_load(spark: SparkSession, landing_root: str, schemas: dict[str, StructType], properties: DataFrame,
                    vendors: DataFrame, fact_table: str, fact_path: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> None:
    """Reload each night for which any CRM file arrives, from all of that night's landed CRM files.

    The stream watches the files of every CRM table, so tasks or
    opportunities that land after their leads count too; a batch names the
    nights it saw, and those nights are recomputed from every CRM table's files (partition
    pruning reads only them) and replace their slice of the leasing fact.  A
    night whose leads haven't landed yet has nothing to load and waits for them.
    """
    create_table(spark, fact_table, fact_path, leasing_fact_like(spark), ["run_date"])
    props = properties.cache()
    vend = vendors.cache()

    def load(nights: list) -> None:
        leads = spark.read.schema(schemas["crm_leads"]).parquet(f"{landing_root}/crm_leads").where(F.col("run_date").isin(nights))
        nights = [r[0] for r in leads.select("run_date").distinct().collect()]
        if nights:
            rows = crm_nights_fact(spark, landing_root, schemas, nights, props, vend)
            replace_slices(spark, fact_table, rows, "run_date", nights)

    if not landed(spark, landing_root):
        return
    watched = None
    for name in CRM_TABLES:
        make_folder(spark, f"{landing_root}/{name}")  # a stream's sources must stay the same between runs
        files = _read(spark, f"{landing_root}/{name}", schemas[name], files_per_trigger).select("run_date")
        watched = files if watched is None else watched.unionByName(files)
    _run(watched, _by_night(load), checkpoint, files_per_trigger)
