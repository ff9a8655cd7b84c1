"""Multi-touch attribution over prospect journeys.

A journey is a converted prospect's touches that fall 0 to 7 days (both ends
included) before its lease.  Long journeys are compressed to first, middle
and last touch.  Six credit models split each lease over the kept touches;
every model gives each journey a total credit of one.

No step sorts a whole journey inside one task: positions come from the
range-partitioned exact numbering of :func:`rank_within`, and journey sizes
and decay totals are aggregates joined back on the journey key, so even a
journey holding a large share of all touches is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.operators.ranking import rank_within

ELIGIBLE_DAYS = 7
DECAY_RATE = 0.1

# Model names and their fixed closing bias (0 = opening-weighted, 100 = closing-weighted).
CLOSING_BIAS = {
    "First Touch": 0,
    "Last Touch": 100,
    "Linear": 33,
    "Time Decay": 50,
    "U-Shape": 40,
    "W-Shape": 30,
}
MODELS = tuple(CLOSING_BIAS)


def eligible_journey_touches(touches: DataFrame, days: int = ELIGIBLE_DAYS) -> DataFrame:
    """Touches of converted prospects with a lease date, 0..``days`` days before the lease."""
    t = touches.where((F.col("Converted") == 1) & F.col("LeaseDate").isNotNull())
    t = t.withColumn("DaysBeforeLease",
                     F.datediff(F.col("LeaseDate"), F.to_date("TouchTime")).cast("int"))
    return t.where((F.col("DaysBeforeLease") >= 0) & (F.col("DaysBeforeLease") <= days))


def compress(eligible: DataFrame, order: list[str], key: str = "ProspectKey") -> DataFrame:
    """Keep first, middle (zero-based ``floor(n/2)``) and last touch when more than three remain.

    Adds ``TouchNumber`` (1..k) and ``TotalTouches`` (k).
    """
    sizes = eligible.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(eligible, [key], order, name="_rank")
    t = ranked.join(sizes, key).withColumn("_pos", F.col("_rank") - 1).drop("_rank")
    mid = F.floor(F.col("_n") / 2)
    long = F.col("_n") > 3
    t = t.where(~long | (F.col("_pos") == 0) | (F.col("_pos") == mid) | (F.col("_pos") == F.col("_n") - 1))
    number = F.when(~long, F.col("_pos") + 1).when(F.col("_pos") == 0, 1).when(F.col("_pos") == mid, 2).otherwise(3)
    total = F.when(long, F.lit(3)).otherwise(F.col("_n"))
    return (t.withColumn("TouchNumber", number.cast("int"))
            .withColumn("TotalTouches", total.cast("int"))
            .drop("_pos", "_n"))


def journeys(touches: DataFrame, days: int = ELIGIBLE_DAYS) -> DataFrame:
    """Compressed journeys of the canonical touch table, ordered by time, vendor and stage."""
    return compress(eligible_journey_touches(touches, days), ["TouchTime", "VendorKey", "FunnelStageKey"])


def _k() -> Column:
    return F.col("TotalTouches")


def _n() -> Column:
    return F.col("TouchNumber")


def first_touch_credit() -> Column:
    return F.when(_n() == 1, 1.0).otherwise(0.0)


def last_touch_credit() -> Column:
    return F.when(_n() == _k(), 1.0).otherwise(0.0)


def linear_credit() -> Column:
    return F.lit(1.0) / _k()


def u_shape_credit(ends: float = 0.4) -> Column:
    """One touch 1; two 0.5 each; otherwise ``ends`` to first and last, the rest shared."""
    middle = F.try_divide(F.lit(1.0 - 2 * ends), _k() - 2)
    return (F.when(_k() == 1, 1.0).when(_k() == 2, 0.5)
            .when((_n() == 1) | (_n() == _k()), ends).otherwise(middle))


def w_shape_credit(peak: float = 0.3) -> Column:
    """One touch 1; two 0.5 each; otherwise ``peak`` to first, middle and last.

    The middle is zero-based position ``floor(k/2)``; the remainder is shared by
    the other touches, or goes to the middle when there are none.
    """
    rest = 1.0 - 3 * peak
    mid_number = F.floor(_k() / 2) + 1
    others = _k() - 3
    is_peak = (_n() == 1) | (_n() == _k()) | (_n() == mid_number)
    return (F.when(_k() == 1, 1.0).when(_k() == 2, 0.5)
            .when(_n() == mid_number, F.when(others == 0, peak + rest).otherwise(peak))
            .when(is_peak, peak)
            .otherwise(F.try_divide(F.lit(rest), others)))


def time_decay_weight(rate: float = DECAY_RATE) -> Column:
    return F.exp(-F.lit(rate) * F.col("DaysBeforeLease"))


def with_time_decay(journey: DataFrame, rate: float = DECAY_RATE, key: str = "ProspectKey") -> DataFrame:
    """Adds ``decay_credit`` (unrounded double): each touch's weight over its journey's total."""
    weighted = journey.withColumn("_w", time_decay_weight(rate))
    totals = weighted.groupBy(key).agg(F.sum("_w").alias("_total"))
    return weighted.join(totals, key).withColumn("decay_credit", F.try_divide(F.col("_w"), F.col("_total"))).drop(
        "_w", "_total")


def attribute_time_decay(journey: DataFrame, rate: float = DECAY_RATE) -> DataFrame:
    """Time-decay credit to 6 places; the last touch is direct, the others assisted."""
    t = with_time_decay(journey, rate)
    return t.select(
        "ProspectKey", "TouchNumber", "VendorKey", "DaysBeforeLease",
        F.round(F.col("decay_credit"), 6).cast("decimal(18,6)").alias("AttributedCredit"),
        F.when(_n() == _k(), 1).otherwise(0).cast("int").alias("IsDirectCredit"),
        F.when(_n() == _k(), 0).otherwise(1).cast("int").alias("IsAssistedCredit"))


def all_model_credits(journey: DataFrame) -> DataFrame:
    """Every kept touch with one credit column per model, computed in a single pass."""
    t = with_time_decay(journey)
    return t.select(
        "ProspectKey", "TouchNumber", "TotalTouches", "VendorKey", "DaysBeforeLease",
        first_touch_credit().alias("First Touch"),
        last_touch_credit().alias("Last Touch"),
        linear_credit().alias("Linear"),
        F.col("decay_credit").alias("Time Decay"),
        u_shape_credit().alias("U-Shape"),
        w_shape_credit().alias("W-Shape"))


def vendor_credit_by_model(journey: DataFrame) -> DataFrame:
    """``(model, VendorKey, credit)``: credit summed per vendor, aggregated before unpivoting."""
    wide = all_model_credits(journey).groupBy("VendorKey").agg(
        *[F.sum(F.col(f"`{m}`")).alias(m) for m in MODELS])
    return wide.unpivot("VendorKey", list(MODELS), "model", "credit")


def bias_table(spark) -> DataFrame:
    return spark.createDataFrame([(m, b) for m, b in CLOSING_BIAS.items()], "model string, closing_bias int")


def compare_models(journey: DataFrame, marketing: DataFrame) -> DataFrame:
    """Credited leases, cost per lease and rank of each vendor under all six models."""
    credit = vendor_credit_by_model(journey)
    spend = marketing.groupBy("VendorKey").agg(F.sum("Spend").alias("spend"))
    j = credit.join(spend, "VendorKey", "left")
    w = Window.partitionBy("model").orderBy(F.desc("credit"))
    bias = F.broadcast(bias_table(journey.sparkSession))
    return j.join(bias, "model").select(
        "model", "VendorKey",
        F.col("credit").alias("credited_leases"),
        F.try_divide(F.coalesce(F.col("spend"), F.lit(0)).cast("double"), F.col("credit"))
        .alias("cost_per_lease"),
        F.dense_rank().over(w).cast("int").alias("rank"),
        "closing_bias")


def recommend_model(journey: DataFrame, behavioural_weight: float = 0.4,
                    trust_weight: float = 0.6) -> DataFrame:
    """Behavioural fit, operational trust and fit score per model; the best is recommended.

    Both lenses are 100 x (1 - total variation distance) between a model's
    vendor credit shares and, for fit, the vendors' shares of kept touches, and
    for trust, the mean shares of the other five models.
    """
    credit = vendor_credit_by_model(journey)
    totals = credit.groupBy("model").agg(F.sum("credit").alias("_tot"))
    shares = credit.join(totals, "model").select(
        "VendorKey", "model", F.try_divide(F.col("credit"), F.col("_tot")).alias("share"))
    wide = shares.groupBy("VendorKey").pivot("model", list(MODELS)).agg(F.first("share"))
    touch = journey.groupBy("VendorKey").agg(F.count(F.lit(1)).alias("_c"))
    touch = touch.select("VendorKey", (F.col("_c") / F.sum("_c").over(Window.partitionBy())).alias("touch_share"))
    grid = wide.join(touch, "VendorKey", "full").fillna(0.0)
    total_all = None
    for m in MODELS:
        c = F.col(f"`{m}`")
        total_all = c if total_all is None else total_all + c
    aggs = []
    for m in MODELS:
        c = F.col(f"`{m}`")
        others = (total_all - c) / (len(MODELS) - 1)
        aggs.append((F.sum(F.abs(c - F.col("touch_share"))) / 2).alias(f"fit::{m}"))
        aggs.append((F.sum(F.abs(c - others)) / 2).alias(f"trust::{m}"))
    tvd = grid.agg(*aggs)
    rows = tvd.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"),
                 (100.0 * (1 - F.col(f"`fit::{m}`"))).alias("behavioural_fit"),
                 (100.0 * (1 - F.col(f"`trust::{m}`"))).alias("operational_trust"))
        for m in MODELS])).alias("r")).select("r.*")
    rows = rows.withColumn("fit_score", behavioural_weight * F.col("behavioural_fit")
                           + trust_weight * F.col("operational_trust"))
    # Six rows, one per model: a global window picks the best (ties to the last name).
    best = F.max(F.struct("fit_score", "model")).over(Window.partitionBy())
    return rows.select("model", "behavioural_fit", "operational_trust", "fit_score",
                       (F.col("model") == best["model"]).alias("recommended"))


def vendor_action_quadrant(touches: DataFrame) -> DataFrame:
    """INVEST, OPTIMIZE, SCALE TEST or CUT from conversion and touch shares against a fair share."""
    credit = (with_time_decay(journeys(touches)).groupBy("VendorKey")
              .agg(F.sum("decay_credit").alias("_credit")))
    all_w = Window.partitionBy()
    conv = credit.select("VendorKey", (F.col("_credit") / F.sum("_credit").over(all_w)).alias("conversion_share"))
    tc = touches.groupBy("VendorKey").agg(F.count(F.lit(1)).alias("_c"))
    tc = tc.select("VendorKey", (F.col("_c") / F.sum("_c").over(all_w)).alias("touch_share"),
                   (F.lit(1.0) / F.count(F.lit(1)).over(all_w)).alias("fair_share"))
    j = tc.join(conv, "VendorKey", "left").withColumn(
        "conversion_share", F.coalesce(F.col("conversion_share"), F.lit(0.0)))
    conv_hi = F.col("conversion_share") > F.col("fair_share")
    touch_hi = F.col("touch_share") > F.col("fair_share")
    action = (F.when(conv_hi & touch_hi, "INVEST").when(touch_hi, "OPTIMIZE")
              .when(conv_hi, "SCALE TEST").otherwise("CUT"))
    return j.select("VendorKey", "conversion_share", "touch_share", "fair_share", action.alias("action"))


def journey_summary(touches: DataFrame) -> DataFrame:
    """Distinct, converted and multi-touch prospects and conversion rate per property.

    Two-level aggregation (prospect within property, then property) keeps the
    work in partial aggregates, so a busy property never lands on one task.
    """
    per = touches.groupBy("PropertyKey", "ProspectKey").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("Converted")).alias("_conv"))
    out = per.groupBy("PropertyKey").agg(
        F.count(F.lit(1)).alias("prospects"),
        F.count_if(F.col("_conv") == 1).alias("converted"),
        F.count_if(F.col("_rows") > 1).alias("multi_touch"))
    return out.withColumn("conversion_rate", F.col("converted") / F.col("prospects"))


def validate_journey_credit(touches: DataFrame, days: int = ELIGIBLE_DAYS) -> DataFrame:
    """Converted prospects whose journey cannot carry exactly one lease of credit, with the first problem."""
    d = F.datediff(F.col("LeaseDate"), F.to_date("TouchTime"))
    per = touches.groupBy("ProspectKey").agg(
        F.max("Converted").alias("_any"), F.min("Converted").alias("_min_c"),
        F.count("LeaseDate").alias("_with_date"), F.count(F.lit(1)).alias("_rows"),
        F.min("LeaseDate").alias("_d0"), F.max("LeaseDate").alias("_d1"),
        F.count_if(d.between(0, days)).alias("_eligible"))
    mixed = ((F.col("_min_c") != F.col("_any")) | (F.col("_d0") != F.col("_d1"))
             | ((F.col("_with_date") > 0) & (F.col("_with_date") < F.col("_rows"))))
    problem = (F.when(F.col("_with_date") == 0, "NO_LEASE_DATE")
               .when(F.col("_eligible") == 0, "NO_ELIGIBLE_TOUCH")
               .when(mixed, "MIXED_CONVERSION"))
    return (per.where(F.col("_any") == 1).select("ProspectKey", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
