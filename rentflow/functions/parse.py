"""Column expressions that type the raw, all-text extract cells.

Every function here takes and returns a ``Column`` and stays inside Spark's
built-in expression set, so typed projections keep whole-stage codegen and
never leave the JVM.  Unparseable text always becomes NULL (ANSI mode would
raise on a plain ``cast``), which is why every parse goes through a regular
expression gate and a ``try_*`` function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Spend exports whose report date is written month/day/year; all others use ISO dates.
US_DATE_SOURCES = ("bing_ads_export", "zillow_leads")

# The seven vendor export stems delivered into the spend folder each night.
SPEND_SOURCES = (
    "google_ads_export",
    "bing_ads_export",
    "meta_ads_export",
    "zillow_leads",
    "apartments_com",
    "apartment_list",
    "display_dsp",
)

# Vendor keys for exports that carry a single vendor.
FIXED_SOURCE_VENDOR = {
    "zillow_leads": 1,
    "apartments_com": 2,
    "apartment_list": 3,
    "bing_ads_export": 5,
}

# Vendor keys for shared exports, chosen by the lower-cased platform/DSP/campaign-type hint.
HINTED_SOURCE_VENDOR = {
    "google_ads_export": {"search": 4, "display": 8},
    "meta_ads_export": {"facebook": 6, "instagram": 7},
    "display_dsp": {"stackadapt": 9, "tradedesk": 10},
}

# Vendors each spend export can report, used to compare a file with the baseline.
SOURCE_VENDOR_SETS = {
    "zillow_leads": (1,),
    "apartments_com": (2,),
    "apartment_list": (3,),
    "google_ads_export": (4, 8),
    "bing_ads_export": (5,),
    "meta_ads_export": (6, 7),
    "display_dsp": (9, 10),
}

ORGANIC_VENDOR = 12
ORGANIC_CHANNEL = 6


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Characters that count as surrounding white space: ASCII white space and the no-break space.
WHITE_SPACE = " \t\n\r\v\f\u00a0"


def strip(c: ColumnLike) -> Column:
    """The cell without surrounding white space of any kind, tabs and line ends included."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def is_text(c: ColumnLike, text: str) -> Column:
    """True when the trimmed cell equals ``text`` exactly (case matters); NULL cells are False."""
    return F.coalesce(strip(col(c)) == F.lit(text), F.lit(False))


def is_live(c: ColumnLike = "IsDeleted") -> Column:
    """Row filter used by every CRM read: trimmed ``IsDeleted`` is exactly ``False``."""
    return is_text(c, "False")


def text_bool(c: ColumnLike) -> Column:
    """``True``/``False`` text to a boolean; anything else is NULL."""
    t = strip(col(c))
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False))


def non_empty(c: ColumnLike) -> Column:
    return F.coalesce(strip(col(c)) != "", F.lit(False))


def property_code_key(c: ColumnLike) -> Column:
    """``PROP`` followed only by digits (after trimming) gives the digits as a key, else NULL."""
    t = strip(col(c))
    return F.when(t.rlike(r"^PROP[0-9]+$"), F.substring(t, 5, 1 << 20).try_cast("bigint"))


def digits_key(c: ColumnLike) -> Column:
    """A trimmed cell made only of digits gives a key, else NULL."""
    t = strip(col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def digits(c: ColumnLike) -> Column:
    """All digits of a cell, in order; NULL stays NULL."""
    return F.regexp_replace(col(c), r"[^0-9]", "")


def iso_date(c: ColumnLike) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (or an impossible day) is NULL."""
    t = col(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def us_date(c: ColumnLike) -> Column:
    """``MM/dd/yyyy`` text to a date; anything else is NULL."""
    t = col(c)
    return F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "MM/dd/yyyy"))


def iso_prefix_date(c: ColumnLike) -> Column:
    """The first 10 characters of a timestamp or date cell, read as an ISO date."""
    return iso_date(F.substring(col(c), 1, 10))


def iso_timestamp(c: ColumnLike) -> Column:
    """The first 19 characters ``yyyy-MM-ddTHH:mm:ss`` as a zone-free timestamp, else NULL.

    The value is rebuilt from its fields with ``make_timestamp_ntz`` so the
    result never depends on the session time zone.
    """
    t = F.substring(col(c), 1, 19)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    valid = F.try_to_timestamp(F.regexp_replace(t, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    built = F.make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        F.substring(t, 18, 2).cast("decimal(8,6)"),
    )
    return F.when(ok & valid, built)


def report_date(source: ColumnLike, text: ColumnLike) -> Column:
    """A spend export's report date: month/day/year for Bing and Zillow, ISO for the others."""
    return F.when(col(source).isin(*US_DATE_SOURCES), us_date(text)).otherwise(iso_date(text))


def money(c: ColumnLike, precision: int = 18, scale: int = 4) -> Column:
    """Money text without ``$``, thousands commas and blanks as an exact decimal, else NULL."""
    cleaned = F.regexp_replace(col(c), r"[$,\s]", "")
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                  cleaned.try_cast(f"decimal({precision},{scale})"))


def number(c: ColumnLike) -> Column:
    """Trimmed numeric text, with or without an exponent, as a double, else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def whole_number(c: ColumnLike) -> Column:
    """Text that is a whole number (digits only after trimming) as a long, else NULL."""
    t = strip(col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def truncated_int(c: ColumnLike) -> Column:
    """Numeric text truncated toward zero (``5.9999999`` gives 5).

    NULL, empty or non-numeric text gives 0, and so does a number that no integer column can hold.
    """
    v = number(c)
    whole = F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v))
    return F.coalesce(whole.try_cast("int"), F.lit(0))


def decimal_or_zero(c: ColumnLike, precision: int = 18, scale: int = 2) -> Column:
    """Numeric text rounded half up to ``scale`` places; otherwise 0."""
    t = strip(col(c))
    ok = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.coalesce(F.when(ok, t.try_cast(f"decimal({precision},{scale})")),
                      F.lit(0).cast(f"decimal({precision},{scale})"))


def spend_vendor(source: ColumnLike, hint: ColumnLike) -> Column:
    """Vendor key of a spend export row from its file stem and (trimmed, case-blind) hint."""
    s = col(source)
    h = F.lower(strip(col(hint)))
    expr = None
    for stem, key in FIXED_SOURCE_VENDOR.items():
        cond = s == stem
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    for stem, mapping in HINTED_SOURCE_VENDOR.items():
        for value, key in mapping.items():
            expr = expr.when((s == stem) & (h == value), F.lit(key))
    return expr.cast("bigint")


def date_key(d: ColumnLike) -> Column:
    """A date as its ``yyyymmdd`` integer key."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_date(k: ColumnLike) -> Column:
    """A ``yyyymmdd`` integer key back to a date."""
    k = col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def round_half_up(c: ColumnLike, places: int = 0) -> Column:
    """Half-up rounding done on decimals, so 0.5 steps never fall to binary error."""
    return F.round(col(c).cast("decimal(38,10)"), places)
