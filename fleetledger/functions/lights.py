"""Traffic-light scoring of KPI values.

A rule is one of:
* ``("higher", green_min, yellow_min)``: green when value >= green_min,
  yellow when >= yellow_min, else red;
* ``("lower", green_max, yellow_max)``: green when value <= green_max,
  yellow when <= yellow_max, else red;
* ``("band", green_lo, green_hi, yellow_lo, yellow_hi)``: green inside the
  green band, yellow inside the yellow band, else red.
Bounds are inclusive and a NULL value is gray.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def light(value: Column, rule: tuple) -> Column:
    kind = rule[0]
    if kind == "higher":
        _, g, y = rule
        lit = F.when(value >= g, "green").when(value >= y, "yellow").otherwise("red")
    elif kind == "lower":
        _, g, y = rule
        lit = F.when(value <= g, "green").when(value <= y, "yellow").otherwise("red")
    elif kind == "band":
        _, glo, ghi, ylo, yhi = rule
        lit = (F.when(value.between(glo, ghi), "green")
               .when(value.between(ylo, yhi), "yellow").otherwise("red"))
    else:
        raise ValueError(f"unknown light rule {rule!r}")
    return F.when(value.isNull(), F.lit("gray")).otherwise(lit)


def light_from_table(value: Column, direction: Column, green_a: Column, green_b: Column,
                     yellow_a: Column, yellow_b: Column) -> Column:
    """Light from per-row thresholds (for a thresholds table joined in)."""
    higher = F.when(value >= green_a, "green").when(value >= yellow_a, "yellow").otherwise("red")
    lower = F.when(value <= green_a, "green").when(value <= yellow_a, "yellow").otherwise("red")
    band = (F.when(value.between(green_a, green_b), "green")
            .when(value.between(yellow_a, yellow_b), "yellow").otherwise("red"))
    return (F.when(value.isNull(), "gray")
            .when(direction == "higher", higher)
            .when(direction == "lower", lower)
            .otherwise(band))


def score_kpis(kpis, thresholds):
    """Score (kpi, value) rows against a thresholds table.

    ``thresholds`` has ``kpi``, ``direction`` (higher, lower or band) and
    bounds ``green_a``, ``green_b``, ``yellow_a``, ``yellow_b`` (only the
    ``_a`` bounds are used by higher and lower). The thresholds table is a
    handful of rows, one per KPI, and is broadcast.
    """
    from pyspark.sql import functions as F

    t = F.broadcast(thresholds)
    j = kpis.join(t, "kpi", "left")
    return j.select("kpi", "value", light_from_table(F.col("value"), F.col("direction"), F.col("green_a"),
                                                     F.col("green_b"), F.col("yellow_a"), F.col("yellow_b")).alias("light"))
