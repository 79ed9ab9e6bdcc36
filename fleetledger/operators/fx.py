"""Official exchange rate: daily series, as-of lookup and conversion.

The landed rate table holds one record per publication with an inclusive
validity range (Saturday's covers the weekend). Every day-keyed result
here has at most one row per calendar day, a bound that does not grow
with the rental data, which is why these frames are safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import money


def daily_fx(fx_rates: DataFrame) -> DataFrame:
    """One official rate per covered day, with a publication-day flag.

    Days in no range stay absent; reversed ranges give no days. Two ranges
    covering one day make the job fail with an error naming the day.
    """
    valid = fx_rates.where(F.col("vigenciahasta") >= F.col("vigenciadesde"))
    days = valid.select(
        F.explode(F.sequence("vigenciadesde", "vigenciahasta")).alias("day"),
        "valor", "vigenciadesde")
    per_day = days.groupBy("day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("valor").alias("_rate"),
        F.max(F.col("day") == F.col("vigenciadesde")).alias("is_publication_day"))
    overlap = F.raise_error(F.concat(F.lit("exchange-rate ranges overlap on "), F.col("day").cast("string")))
    return per_day.select(
        "day",
        F.when(F.col("_n") > 1, overlap).otherwise(F.col("_rate")).cast("decimal(14,4)").alias("rate"),
        "is_publication_day")


def rate_as_of(days: DataFrame, fx_rates: DataFrame, day_col: str = "day") -> DataFrame:
    """For each distinct day, the latest publication on or before it.

    The distinct days and the publications (both at most one row per
    calendar day) are stacked and a running ``last`` over day order
    carries each publication forward, so a rate published later is never
    used. The window sees only these per-day rows, never raw facts.
    """
    wanted = days.select(F.col(day_col).alias("day")).where(F.col("day").isNotNull()).distinct()
    pubs = fx_rates.select(F.col("vigenciadesde").alias("day"),
                           F.struct(F.col("vigenciadesde").alias("d"), F.col("valor").alias("v")).alias("_pub"))
    stacked = (wanted.select("day", F.lit(None).cast(pubs.schema["_pub"].dataType).alias("_pub"),
                             F.lit(0).alias("_kind"))
               .unionByName(pubs.withColumn("_kind", F.lit(1))))
    w = Window.orderBy("day", F.desc("_kind")).rowsBetween(Window.unboundedPreceding, 0)
    carried = stacked.withColumn("_last", F.last("_pub", ignorenulls=True).over(w))
    return carried.where(F.col("_kind") == 0).select(
        "day", F.col("_last.d").alias("rate_date"), F.col("_last.v").alias("rate"))


def with_daily_rate(df: DataFrame, day: str, daily: DataFrame, rate_name: str = "rate") -> DataFrame:
    """Attach the daily official rate of ``day`` (NULL when the day has none)."""
    d = F.broadcast(daily.select(F.col("day").alias("_fx_day"), F.col("rate").alias(rate_name)))
    return df.join(d, df[day] == d["_fx_day"], "left").drop("_fx_day")


def latest_rate(fx_rates: DataFrame):
    """Scalar subquery: the rate of the latest publication."""
    return fx_rates.select(F.max_by("valor", "vigenciadesde")).scalar()


def usd_to_local(rentals: DataFrame, fx_rates: DataFrame, missing: str = "null") -> DataFrame:
    """Net and total of USD contracts in local currency at the handover day's rate.

    Converted per row before any sum, half away from zero. ``missing`` is
    ``"null"`` (no rate, no value) or ``"latest"`` (the latest published
    rate stands in for a missing day).
    """
    if missing not in ("null", "latest"):
        raise ValueError("missing must be 'null' or 'latest'")
    r = (rentals.where(F.col("rntl_rental_currency_code") == F.lit("USD"))
         .select("rntl_mvnr", F.to_date("rntl_handover_date").alias("handover_day"),
                 "rntl_revenue_rental", "rntl_tax_rental"))
    r = with_daily_rate(r, "handover_day", daily_fx(fx_rates))
    rate = F.col("rate")
    if missing == "latest":
        rate = F.coalesce(rate, latest_rate(fx_rates))
    r = r.withColumn("rate", rate.cast("decimal(14,4)"))
    return r.select(
        "rntl_mvnr", "handover_day", "rate",
        money(F.col("rntl_revenue_rental") * F.col("rate"), 0).alias("net_local"),
        money((F.col("rntl_revenue_rental") + F.col("rntl_tax_rental")) * F.col("rate"), 0).alias("total_local"))


def fx_gap(rentals: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """USD net at the official rate against the source system's own local net."""
    r = (rentals.where(F.col("rntl_rental_currency_code") == F.lit("USD"))
         .select("rntl_mvnr", F.to_date("rntl_handover_date").alias("_d"),
                 "rntl_revenue_rental", "rntl_revenue_local_currency"))
    r = with_daily_rate(r, "_d", daily_fx(fx_rates))
    official = money(F.col("rntl_revenue_rental") * F.col("rate"), 0)
    source = money("rntl_revenue_local_currency", 0)
    return r.select("rntl_mvnr", official.alias("official_local"), source.alias("source_local"),
                    (official - source).cast("decimal(19,0)").alias("gap_local"))


def rate_as_of_handover(rentals: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Latest publication on or before each distinct rental handover day."""
    days = rentals.select(F.to_date("rntl_handover_date").alias("day"))
    return rate_as_of(days, fx_rates)
