"""Reading the nightly bronze CSV deliveries.

Deliveries land as ``<root>/<family>/<YYYY-MM-DD>/<stem>_<YYYYMMDD>.csv``, or
flat as ``<root>/<family>/<stem>_<YYYYMMDD>.csv``.  The files that count are
chosen from a listing before anything is read.  Every cell is read as text
under the name that its own file's header gives it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.sources.deliveries import delivered_paths, first_row, name_date

DATED_FOLDER = r"/(\d{4}-\d{2}-\d{2})/[^/]+$"


def _run_date(path: Column) -> Column:
    folder = F.regexp_extract(path, DATED_FOLDER, 1)
    return F.coalesce(F.try_to_date(F.nullif(folder, F.lit("")), "yyyy-MM-dd"),
                      name_date(path))


def scan_bronze(spark: SparkSession, root: str, family: str, stem: str, dates: Sequence[str] | None = None,
                columns: Sequence[str] = ()) -> DataFrame:
    """All-text rows of one export (``stem``) of a family, with ``run_date`` and ``source_file``.

    ``dates`` (``YYYY-MM-DD``) limits the scan to those nights; a night without
    a file adds no rows.  Files are read together where their headers agree.
    The declared ``columns`` are in the result whatever was delivered.
    """
    layouts = {}
    for path in delivered_paths(spark, f"{root}/{family}", stem, dates):
        layouts.setdefault(first_row(spark, path), []).append(path)
    path = F.col("_metadata.file_path")
    out = spark.createDataFrame([], ", ".join([*[f"`{c}` string" for c in columns], "run_date date", "source_file string"]))
    for header, paths in layouts.items():
        if not header:
            continue
        rows = spark.read.schema(", ".join(f"`{c}` string" for c in header)).csv(
            paths, header=True, multiLine=True, escape='"', encoding="UTF-8")
        out = out.unionByName(rows.select("*", _run_date(path).alias("run_date"), F.col("_metadata.file_name").alias("source_file")),
                              allowMissingColumns=True)
    return out.select(*[c for c in out.columns if c not in ("run_date", "source_file")], "run_date", "source_file")


def file_row_counts(tables: dict[str, DataFrame], split_column: dict[str, str] | None = None) -> DataFrame:
    """Rows per table name, source file and run date over extract tables.

    ``split_column`` names, per table, a column whose value replaces the
    table name (the shared spend table carries each file's export stem).
    """
    split_column = split_column or {}
    out = None
    for name, df in tables.items():
        label = F.col(split_column[name]) if name in split_column else F.lit(name)
        c = df.groupBy(label.alias("table_name"), "source_file", "run_date").agg(F.count(F.lit(1)).alias("rows"))
        out = c if out is None else out.unionByName(c)
    return out
