"""Reading the nightly extract tables and the typed baseline.

Every table lives as one Parquet dataset under a root folder, named after the
table.  Reads are lazy; Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRM_TABLES = (
    "crm_leads",
    "crm_opportunities",
    "crm_tasks",
    "crm_campaigns",
    "crm_campaign_members",
)
EXTRACT_TABLES = CRM_TABLES + ("spend_exports", "ops_snapshots")
BASELINE_TABLES = ("baseline_marketing_daily", "baseline_property_daily", "journey_touches")
DIMENSION_TABLES = ("properties", "ad_vendors")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the warehouse folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Warehouse:
    """Lazy attribute access to the tables under one root: ``Warehouse(spark, root).crm_leads``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
