"""Calendar, reporting periods and the date-window lookups measures need.

Reporting periods are calendar months clipped to the span of a daily fact.
A periods table has one row per month of that span, so it is bounded by the
calendar (a decade is 120 rows) and safe to broadcast however large the facts
grow.  Windowed lookups (a snapshot on the period's last day, a trailing
thirty-day sum) are equi-joins against that small table, never range joins
that would compare every fact row with every period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions.parse import date_key, key_date

# English month and weekday names of the date dimension.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def span_of(df: DataFrame, key_col: str = "DateKey") -> DataFrame:
    """One row ``(span_start, span_end)`` with the least and greatest date of a ``yyyymmdd`` column."""
    return df.agg(F.min(key_col).alias("lo"), F.max(key_col).alias("hi")).select(
        key_date("lo").alias("span_start"), key_date("hi").alias("span_end"))


PERIOD_SCHEMA = "month date, start date, end date, start_key int, end_key int, days int"


def month_periods(df: DataFrame, key_col: str = "DateKey") -> DataFrame:
    """Calendar months clipped to the span of ``df``.

    Columns: ``month`` (first day of the month), ``start`` and ``end`` (the
    clipped first and last dates), ``start_key``/``end_key`` as ``yyyymmdd`` and
    ``days``, the clipped length.  The span is one small aggregate read once;
    the periods (one row per month) then form a local table, so every later
    join reuses it instead of aggregating the fact again.
    """
    lo, hi = df.agg(F.min(key_col), F.max(key_col)).first()
    rows = []
    if lo is not None:
        first, last = _key_to_date(lo), _key_to_date(hi)
        month = first.replace(day=1)
        while month <= last:
            following = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            start, end = max(month, first), min(following - dt.timedelta(days=1), last)
            rows.append((month, start, end, _date_to_key(start), _date_to_key(end), (end - start).days + 1))
            month = following
    return _local_periods(df.sparkSession, rows)


def previous_periods(periods: DataFrame) -> DataFrame:
    """For each period, as many days right before it, under the ``month`` of the period they are compared with."""
    rows = []
    for r in periods.collect():  # one row for each month of the calendar
        start, end = r["start"] - dt.timedelta(days=r["days"]), r["start"] - dt.timedelta(days=1)
        rows.append((r["month"], start, end, _date_to_key(start), _date_to_key(end), r["days"]))
    return _local_periods(periods.sparkSession, rows)


def _local_periods(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in
                                       (c.split() for c in PERIOD_SCHEMA.split(", "))])
    names = ["month", "start", "end", "start_key", "end_key", "days"]
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, r)]) for r in rows]
    return spark.range(1).select(F.explode(F.array(*structs)).alias("_p")).select(
        *[F.col(f"_p.{n}").alias(n) for n in names])


def _key_to_date(key: int) -> dt.date:
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def _date_to_key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def build_calendar(df: DataFrame, key_col: str = "DateKey", role: str = "date") -> DataFrame:
    """Date dimension over the span of ``df``, one row per day without gaps.

    Weeks start on Monday and the first partial week of a year is week 0:
    ``floor((day_of_year + 6 - weekday) / 7)`` with Monday as weekday 0.
    The ``lease`` role names the key ``LeaseDateKey`` for the lease-date copy.
    """
    span = span_of(df, key_col)
    days = span.select(F.explode(F.sequence("span_start", "span_end")).alias("Date"))
    weekday0 = (F.dayofweek("Date") + 5) % 7  # Monday 0 .. Sunday 6
    month_name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month("Date"))
    day_name = F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), weekday0 + 1)
    cal = days.select(
        date_key("Date").alias("DateKey"),
        F.col("Date"),
        F.year("Date").alias("Year"),
        F.quarter("Date").alias("Quarter"),
        F.month("Date").alias("MonthNumber"),
        month_name.alias("MonthName"),
        F.floor((F.dayofyear("Date") + 6 - weekday0) / 7).cast("int").alias("WeekOfYear"),
        (weekday0 + 1).cast("int").alias("DayOfWeekNumber"),
        day_name.alias("DayOfWeekName"),
        F.when(weekday0 >= 5, 1).otherwise(0).alias("IsWeekend"),
        F.when(F.col("Date") == F.last_day("Date"), 1).otherwise(0).alias("IsMonthEnd"),
    )
    if role == "lease":
        cal = cal.withColumnRenamed("DateKey", "LeaseDateKey")
    return cal


def in_periods(df: DataFrame, date_col: str, periods: DataFrame) -> DataFrame:
    """Tag each row with the period (``month``) its date falls in; rows outside every period drop.

    An equi-join on the calendar month against the broadcast periods table, in
    which a period is listed under every month it touches, then a bounds
    check.  Where periods overlap, a row counts in each.
    """
    touched = F.sequence(F.trunc("start", "MM"), F.trunc("end", "MM"), F.expr("interval 1 month"))
    p = F.broadcast(periods.select("month", "start", "end", "days", F.explode(touched).alias("_m")))
    tagged = df.withColumn("_m", F.trunc(F.col(date_col), "MM"))
    return tagged.join(p, "_m").where((F.col(date_col) >= F.col("start")) & (F.col(date_col) <= F.col("end"))).drop("_m")


def at_period_end(df: DataFrame, key_col: str, periods: DataFrame) -> DataFrame:
    """Rows dated exactly on a period's last day, tagged with that period's ``month``."""
    p = F.broadcast(periods.select("month", "end_key"))
    return df.join(p, df[key_col] == p["end_key"]).drop("end_key")


def trailing_sums(df: DataFrame, key_col: str, anchors: DataFrame, keys: list[str],
                  values: list[str], days: int = 30) -> DataFrame:
    """Sums of ``values`` over rows dated ``anchor - (days-1)`` .. ``anchor`` for every anchor.

    ``anchors`` holds one ``anchor`` date per row and is small (period ends).
    Each anchor is listed under the ``days``-wide day buckets its window
    touches, so a fact row finds its anchors by an equi-join on its own
    bucket: linear in the fact, no range join.  Output columns: ``keys``,
    ``anchor`` and one sum per value; anchors without rows are absent.
    """
    epoch = F.lit("1970-01-01").cast("date")
    a = anchors.select(F.col("anchor")).distinct().withColumn("_an", F.datediff("anchor", epoch))
    a = a.withColumn("_bucket", F.explode(F.sequence(
        F.floor((F.col("_an") - (days - 1)) / days).cast("bigint"),
        F.floor(F.col("_an") / days).cast("bigint"))))
    d = key_date(key_col) if dict(df.dtypes).get(key_col) in ("int", "bigint") else F.col(key_col)
    rows = df.withColumn("_dn", F.datediff(d, epoch)).withColumn(
        "_bucket", F.floor(F.col("_dn") / days).cast("bigint"))
    joined = rows.join(F.broadcast(a), "_bucket").where(
        (F.col("_dn") <= F.col("_an")) & (F.col("_dn") >= F.col("_an") - (days - 1)))
    return joined.groupBy(*keys, "anchor").agg(*[F.sum(v).alias(v) for v in values])


def properties_by_period(keys: DataFrame, periods: DataFrame) -> DataFrame:
    """Every key row expanded to every period of ``periods``.

    ``periods`` has one row per month of the reporting span, a handful of
    rows bounded by the calendar rather than the data, so it is read once and
    inlined as a literal array; each key row then explodes into its periods,
    a narrow step that is linear in the output and needs no join.
    """
    rows = periods.collect()
    if not rows:
        return keys.join(periods, how="left_semi")
    structs = [F.struct(*[F.lit(r[c]).alias(c) for c in periods.columns]) for r in rows]
    return keys.select("*", F.explode(F.array(*structs)).alias("_period")).select(*keys.columns, "_period.*")
