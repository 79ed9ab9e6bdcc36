"""Commercial reports over billable contracts and their charge lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import COMMISSIONABLE_CODES, TAX_FACTOR
from ..functions.money import dec_ratio, money, pct
from ..functions.ranking import global_position, top_k
from .rentals import with_vehicle

SUMMARY_MEASURES = ("base_usd", "extras_usd", "gross_usd", "discount_usd", "net_usd", "tax_usd", "total_usd")


def report_rows(summary: DataFrame, rentals_in_scope: DataFrame) -> DataFrame:
    """Contract summaries of the billable rentals in a report's scope."""
    return summary.join(rentals_in_scope, "rntl_mvnr")


def revenue_headline(rows: DataFrame) -> DataFrame:
    """One row of headline totals; counts are 0 and sums NULL without rows."""
    a = rows.agg(F.count(F.lit(1)).alias("contracts"), F.sum("rntl_rental_days").alias("days"),
                 *[F.sum(m).alias(m) for m in SUMMARY_MEASURES])
    return a.select(
        "contracts", F.col("days").cast("bigint").alias("days"),
        *[F.col(m).cast("decimal(28,2)").alias(m) for m in SUMMARY_MEASURES],
        dec_ratio("net_usd", "contracts").alias("avg_ticket_usd"),
        pct("extras_usd", F.col("base_usd") + F.col("extras_usd")).alias("extras_share_pct"))


def measures_long(headline: DataFrame) -> DataFrame:
    """Headline measures as (measure, value) rows."""
    from .reshape import melt_measures

    names = [c for c in headline.columns if c not in ("contracts", "days")]
    rounded = headline.select(*[F.round(F.col(c), 2).alias(c) for c in names])
    return melt_measures(rounded, [], names)


def revenue_mix_by_branch(rows: DataFrame) -> DataFrame:
    """Base, extras and their share per handover branch."""
    a = rows.groupBy(F.col("brnc_code_handover").alias("brnc_code")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.coalesce(F.sum("base_usd"), F.lit(0)).cast("decimal(28,2)").alias("base_usd"),
        F.coalesce(F.sum("extras_usd"), F.lit(0)).cast("decimal(28,2)").alias("extras_usd"))
    both = F.col("base_usd") + F.col("extras_usd")
    return a.select("brnc_code", "rentals", "base_usd", "extras_usd", pct("extras_usd", both).alias("extras_pct"),
                    dec_ratio(both, "rentals").alias("per_rental_usd"))


def usd_lines_of(enriched_contract_lines: DataFrame, rentals_in_scope: DataFrame) -> DataFrame:
    """Current contract lines with a USD value, of the rentals in scope."""
    keys = rentals_in_scope.select(F.col("rntl_mvnr").alias("doc"))
    return enriched_contract_lines.where(F.col("value_usd").isNotNull()).join(keys, "doc", "left_semi")


def revenue_by_charge_category(lines: DataFrame, by_branch: bool = False) -> DataFrame:
    """Lines, contracts, amount and share per charge category (optionally per branch).

    The share's denominator is a window over the per-category aggregate
    (per branch when split): a handful of rows, whatever the data size.
    ``by_branch`` needs a ``brnc_code_handover`` column on the lines.
    """
    keys = (["brnc_code_handover"] if by_branch else []) + ["category"]
    a = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("doc").alias("contracts"),
                                 F.sum("value_usd").cast("decimal(28,2)").alias("amount_usd"))
    part = Window.partitionBy(*(["brnc_code_handover"] if by_branch else [F.lit(1)]))
    total = F.sum("amount_usd").over(part)
    return a.select(*keys, "lines", "contracts", "amount_usd", pct("amount_usd", total).alias("share_pct"))


def top_charge_codes(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k codes with the largest USD amount; shares are of the top k only."""
    a = lines.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.sum("value_usd").cast("decimal(28,2)").alias("amount_usd"), F.count(F.lit(1)).alias("lines"))
    top = top_k(a, [F.desc("amount_usd"), F.asc("code")], k)
    total = F.sum("amount_usd").over(Window.partitionBy(F.lit(1)))
    return top.select("code", "rank", "amount_usd", "lines", pct("amount_usd", total).alias("share_pct"))


def class_distribution(rentals_in_scope: DataFrame, class_changes: DataFrame) -> DataFrame:
    """Per delivered class: rentals, net, ticket, days, class changes and walk-ins."""
    r = rentals_in_scope.join(class_changes.select("rntl_mvnr", "class_change"), "rntl_mvnr", "left")
    changed = F.col("class_change").isNotNull() & (F.col("class_change") != "MATCH")
    a = r.groupBy("vhgr_crs").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("rntl_revenue_rental").cast("decimal(28,2)").alias("net_usd"),
        F.avg("rntl_rental_days").alias("_days"), F.count_if(changed).alias("class_changes"),
        F.count_if(F.col("rsrv_resn") == 0).alias("walk_ins"))
    return a.select("vhgr_crs", "rentals", "net_usd", dec_ratio("net_usd", "rentals").alias("avg_ticket_usd"),
                    F.round(F.col("_days").cast("double"), 2).alias("avg_days"), "class_changes", "walk_ins",
                    pct("class_changes", "rentals").alias("change_rate_pct"),
                    pct("walk_ins", "rentals").alias("walk_in_rate_pct"))


def class_transitions(rentals_in_scope: DataFrame, class_changes: DataFrame) -> DataFrame:
    """Rentals and net per (reserved, delivered) class pair that differs."""
    r = rentals_in_scope.select("rntl_mvnr", "rntl_revenue_rental").join(
        class_changes.select("rntl_mvnr", "reserved_class", "delivered_class"), "rntl_mvnr")
    r = r.where(F.col("reserved_class").isNotNull() & F.col("delivered_class").isNotNull()
                & (F.col("reserved_class") != F.col("delivered_class")))
    return r.groupBy("reserved_class", "delivered_class").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("rntl_revenue_rental").cast("decimal(28,2)").alias("net_usd"))


def top_vehicle_models(rentals_in_scope: DataFrame, k: int = 20) -> DataFrame:
    """The k most rented non-blank models with net, ticket, days and plates."""
    r = rentals_in_scope.where(F.col("vehicle") != F.lit(""))
    a = r.groupBy(F.col("vehicle").alias("model")).agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("rntl_revenue_rental").cast("decimal(28,2)").alias("net_usd"),
        F.sum("rntl_rental_days").cast("bigint").alias("days"), F.count_distinct("plate").alias("plates"))
    top = top_k(a, [F.desc("rentals"), F.asc("model")], k)
    return top.select("model", "rank", "rentals", "net_usd", dec_ratio("net_usd", "rentals").alias("avg_ticket_usd"),
                      "days", "plates")


def advisor_ranking(rows: DataFrame) -> DataFrame:
    """Advisors by net revenue with running share of the total.

    The ranking window runs over one row per advisor.
    """
    a = rows.where(F.col("oprt_bed").isNotNull()).groupBy("oprt_bed").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("net_usd").cast("decimal(28,2)").alias("net_usd"),
        F.sum("base_usd").cast("decimal(28,2)").alias("base_usd"),
        F.sum("extras_usd").cast("decimal(28,2)").alias("extras_usd"),
        F.sum("rntl_rental_days").cast("bigint").alias("days"))
    order = Window.orderBy(F.desc_nulls_last("net_usd"), F.asc("oprt_bed"))
    running = F.sum("net_usd").over(order.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("net_usd").over(Window.partitionBy(F.lit(1)))
    return a.select(
        "oprt_bed", F.row_number().over(order).alias("rank"), "rentals", "net_usd", "base_usd", "extras_usd",
        dec_ratio("net_usd", "rentals").alias("avg_ticket_usd"), "days",
        pct("extras_usd", F.col("base_usd") + F.col("extras_usd")).alias("extras_pct"),
        pct(running, total).alias("cumulative_share_pct"))


def filter_domains(rentals: DataFrame) -> DataFrame:
    """Values offered by report filters and the date and year bounds."""
    def kind(name: str, c: Column) -> DataFrame:
        return rentals.select(F.lit(name).alias("kind"), c.alias("value")).where(F.col("value").isNotNull()).distinct()

    hd = F.to_date("rntl_handover_date")
    bounds = rentals.agg(F.min(hd).alias("lo"), F.max(hd).alias("hi")).select(F.explode(F.array(
        F.struct(F.lit("MIN_DATE").alias("kind"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("MAX_DATE").alias("kind"), F.date_format("hi", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("MIN_YEAR").alias("kind"), F.year("lo").cast("string").alias("value")),
        F.struct(F.lit("MAX_YEAR").alias("kind"), F.year("hi").cast("string").alias("value")))).alias("b")
    ).select("b.kind", "b.value")
    return (kind("BRANCH", F.col("brnc_code_handover").cast("string"))
            .unionByName(kind("CLASS", F.col("vhgr_crs")))
            .unionByName(kind("CHANNEL", F.col("rntl_scd_level1")))
            .unionByName(bounds))


def contract_listing(rows: DataFrame, split: DataFrame, search: str | None = None, k: int | None = None) -> DataFrame:
    """Billable contracts newest first with prepaid and counter parts.

    Without ``k`` every contract is numbered, which uses a distributed
    global numbering rather than one window over all rows.
    """
    r = rows
    if search:
        r = r.where(F.col("rntl_mvnr").cast("string").contains(search))
    parts = split.groupBy(F.col("chra_mvnr").alias("rntl_mvnr")).agg(
        F.sum("prepaid_rental").alias("_p"), F.sum("counter_rental").alias("_c"))
    r = r.join(parts, "rntl_mvnr", "left")
    prepaid = money(F.col("_p") - F.coalesce(F.col("rntl_discount_main_rental"), F.lit(0)))
    counter = money(F.col("_c") - F.coalesce(F.col("rntl_discount_secondary_rental"), F.lit(0)))
    r = r.select("rntl_mvnr", F.col("rntl_handover_datm").alias("handover"), "total_usd",
                 prepaid.alias("prepaid_usd"), counter.alias("counter_usd"))
    order = [F.desc("handover"), F.desc("rntl_mvnr")]
    r = top_k(r, order, k, "position") if k else global_position(r, F.col("handover"), order).withColumn("position", F.col("position").cast("int"))
    tax = F.lit(TAX_FACTOR).cast("decimal(3,2)")
    return r.select("rntl_mvnr", "position", "handover", "total_usd", "prepaid_usd", "counter_usd",
                    money(F.col("prepaid_usd") * tax).alias("prepaid_with_tax_usd"),
                    money(F.col("counter_usd") * tax).alias("counter_with_tax_usd"))


def daily_rate_by_category(rentals: DataFrame, vehicle_groups: DataFrame, date_from: dt.date | None,
                           date_to: dt.date | None) -> DataFrame:
    """Per class category: rentals, days, base, extras, total and base per day (local)."""
    r = rentals
    hd = F.to_date("rntl_handover_date")
    if date_from is not None:
        r = r.where(hd >= F.lit(date_from))
    if date_to is not None:
        r = r.where(hd <= F.lit(date_to))
    g = F.broadcast(vehicle_groups.select(F.col("vhgr_crs").alias("_g"), F.col("vhgr_category_level2").alias("_cat")))
    r = r.join(g, r["vhgr_crs"] == g["_g"], "left")
    a = r.groupBy(F.coalesce(F.col("_cat"), F.lit("SIN CATEGORIA")).alias("category")).agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("rntl_rental_days").alias("days"),
        F.sum("rntl_revenue_main_local").alias("_b"), F.sum("rntl_revenue_secondary_local").alias("_x"))
    base = money("_b", 0, 28)
    extras = money("_x", 0, 28)
    return a.where(F.col("days") > 0).select(
        "category", "rentals", F.col("days").cast("bigint").alias("days"), base.alias("base_local"),
        extras.alias("extras_local"), (base + extras).cast("decimal(28,0)").alias("total_local"),
        dec_ratio(base, "days", 0).alias("base_per_day_local"))


def daily_revenue_components(rentals: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Per handover day: header main and secondary revenue and the extras share."""
    hd = F.to_date("rntl_handover_date")
    r = rentals.where(hd.between(F.lit(date_from), F.lit(date_to)))
    a = r.groupBy(hd.alias("day")).agg(money(F.sum("rntl_revenue_main_local"), 0, 28).alias("main_local"),
                                       money(F.sum("rntl_revenue_secondary_local"), 0, 28).alias("secondary_local"))
    return a.select("day", "main_local", "secondary_local",
                    pct("secondary_local", F.col("main_local") + F.col("secondary_local")).alias("extras_share_pct"))


# --- charges page ---------------------------------------------------------

BUCKETS = ("SALES", "COVER", "LOCATION", "EXTRAS")


def bucket_of(code: Column) -> Column:
    return (F.when(code == "T", "SALES").when(code.isin("BF", "LD", "SL"), "COVER")
            .when(code == "Y", "LOCATION").otherwise("EXTRAS"))


def priced_contracts(rentals: DataFrame, vehicles: DataFrame, daily: DataFrame, date_from: dt.date | None = None,
                     date_to: dt.date | None = None) -> DataFrame:
    """USD contracts with a plate, handed over in the period, with the rate of that day and their discounts."""
    from .fx import with_daily_rate

    r = rentals.where(F.col("rntl_rental_currency_code") == F.lit("USD"))
    hd = F.to_date("rntl_handover_date")
    if date_from is not None:
        r = r.where(hd >= F.lit(date_from))
    if date_to is not None:
        r = r.where(hd <= F.lit(date_to))
    r = with_vehicle(r.select("rntl_mvnr", "rsrv_resn", "vhcl_int_num", "oprt_bed", "brnc_code_handover", hd.alias("handover_day"),
                              "rntl_discount_main_rental", "rntl_discount_secondary_rental"), vehicles)
    r = r.where(F.trim(F.coalesce(F.col("plate"), F.lit(""))) != F.lit(""))
    return with_daily_rate(r, "handover_day", daily)


def priced_charge_lines(split: DataFrame, contracts: DataFrame) -> DataFrame:
    """Counter-ledger lines of ``priced_contracts``, priced in local currency per line.

    Keeps lines with a positive value. When the counter part is below a cent
    the whole line counts as prepaid. Local values convert per line at the
    handover day's rate. The contract's discounts stand on each of its lines.
    """
    lines = split.where(F.col("chra_value_rental") > 0).join(
        contracts.select(F.col("rntl_mvnr").alias("chra_mvnr"), "oprt_bed", "brnc_code_handover", "rate",
                         F.col("rntl_discount_main_rental").alias("discount_main_usd"),
                         F.col("rntl_discount_secondary_rental").alias("discount_secondary_usd")), "chra_mvnr")
    noise = F.abs(F.col("counter_rental")) < F.lit(0.01)
    prepaid = F.when(noise, F.col("chra_value_rental")).otherwise(F.col("prepaid_rental")).cast("decimal(18,2)")
    counter = F.when(noise, F.lit(0)).otherwise(F.col("counter_rental")).cast("decimal(18,2)")
    lines = lines.select("chra_mvnr", "chra_pos", "chra_chco", bucket_of(F.col("chra_chco")).alias("bucket"),
                         F.col("chra_value_rental").cast("decimal(18,2)").alias("line_usd"),
                         prepaid.alias("prepaid_usd"), counter.alias("counter_usd"),
                         "rate", "oprt_bed", "brnc_code_handover", "discount_main_usd", "discount_secondary_usd")
    local = lambda c: money(F.col(c) * F.col("rate"), 0)
    return lines.select("chra_mvnr", "chra_pos", "chra_chco", "bucket", "line_usd", "prepaid_usd", "counter_usd",
                        local("line_usd").alias("line_local"), local("prepaid_usd").alias("prepaid_local"),
                        local("counter_usd").alias("counter_local"), "oprt_bed", "brnc_code_handover", "discount_main_usd", "discount_secondary_usd")


PRICED_COLUMNS = ("chra_mvnr", "chra_pos", "chra_chco", "bucket", "line_usd", "prepaid_usd", "counter_usd",
                  "line_local", "prepaid_local", "counter_local")


def charge_bucket_summary(priced: DataFrame) -> DataFrame:
    """Counter, prepaid and total per bucket (all four present), then gross, discount, net.

    Lines are added up by contract, whose discounts count once, and then over
    all contracts; the seven rows are made of that one row of sums.
    """
    parts = {"c": "counter_usd", "p": "prepaid_usd", "t": "line_usd"}
    by_contract = priced.groupBy("chra_mvnr").agg(
        *[F.sum(F.when(F.col("bucket") == b, F.col(column))).alias(f"{b}_{part}") for b in BUCKETS for part, column in parts.items()],
        (-F.max("discount_secondary_usd")).alias("DISCOUNT_c"), (-F.max("discount_main_usd")).alias("DISCOUNT_p"))
    sums = by_contract.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in by_contract.columns if c != "chra_mvnr"])
    rows = {b: {part: F.col(f"{b}_{part}") for part in parts} for b in BUCKETS}
    rows["GROSS"] = {part: sum((F.col(f"{b}_{part}") for b in BUCKETS), F.lit(0)) for part in parts}
    rows["DISCOUNT"] = {"c": F.col("DISCOUNT_c"), "p": F.col("DISCOUNT_p"), "t": F.col("DISCOUNT_c") + F.col("DISCOUNT_p")}
    rows["NET"] = {part: rows["GROSS"][part] + rows["DISCOUNT"][part] for part in parts}
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("order"), F.lit(name).alias("bucket"), *[row[part].cast("decimal(28,2)").alias(column) for part, column in
                                                                         (("c", "counter_usd"), ("p", "prepaid_usd"), ("t", "total_usd"))])
        for i, (name, row) in enumerate(rows.items(), 1)])))


def charge_code_summary(priced: DataFrame) -> DataFrame:
    """Per bucket and code: contracts, lines, amounts and the commissionable flag."""
    a = priced.groupBy("bucket", "chra_chco").agg(
        F.count_distinct("chra_mvnr").alias("contracts"), F.count(F.lit(1)).alias("lines"),
        F.sum("counter_usd").cast("decimal(28,2)").alias("counter_usd"),
        F.sum("prepaid_usd").cast("decimal(28,2)").alias("prepaid_usd"),
        F.sum("line_usd").cast("decimal(28,2)").alias("total_usd"))
    return a.withColumn("commissionable", F.coalesce(F.col("chra_chco").isin(*COMMISSIONABLE_CODES), F.lit(False)))


def commission_base_expr() -> Column:
    """A pure counter sale of a commissionable code."""
    return (F.col("chra_chco").isin(*COMMISSIONABLE_CODES) & (F.col("counter_usd") > F.lit(0.01))
            & (F.col("prepaid_usd") < F.lit(0.01)))


def advisor_name(advisors: DataFrame) -> DataFrame:
    full = F.concat_ws(" ", F.trim("nombres"), F.trim("apellidos"))
    return advisors.select(F.col("codigo_silver").alias("_adv"), full.alias("_name"))


def advisor_commissions(priced: DataFrame, advisors: DataFrame) -> DataFrame:
    """Per handover advisor: commission base, its share of counter sales, and base with tax."""
    base = commission_base_expr()
    a = priced.groupBy("oprt_bed").agg(
        F.count_distinct("chra_mvnr").alias("contracts"),
        F.count_if(F.col("counter_usd") > 0).alias("counter_lines"),
        F.coalesce(F.sum(F.when(base, F.col("counter_usd"))), F.lit(0)).cast("decimal(28,2)").alias("base_usd"),
        F.sum("counter_usd").cast("decimal(28,2)").alias("counter_total_usd"))
    names = F.broadcast(advisor_name(advisors))
    a = a.join(names, a["oprt_bed"] == names["_adv"], "left")
    name = (F.when(F.col("oprt_bed").isNull(), F.lit("Sin asesor"))
            .when(F.col("_adv").isNull(), F.concat(F.lit("Asesor "), F.col("oprt_bed").cast("string")))
            .otherwise(F.col("_name")))
    tax = F.lit(TAX_FACTOR).cast("decimal(3,2)")
    return a.select("oprt_bed", name.alias("name"), "contracts", "counter_lines", "base_usd", "counter_total_usd",
                    pct("base_usd", "counter_total_usd").alias("base_pct"),
                    money(F.col("base_usd") * tax, 2, 28).alias("base_with_tax_usd"))


def commission_detail(priced: DataFrame, advisor: Column | int | None) -> DataFrame:
    """The commission-base lines of one advisor, with and without tax."""
    lines = priced.where(commission_base_expr())
    if isinstance(advisor, int):
        lines = lines.where(F.col("oprt_bed") == advisor)
    elif advisor is not None:
        lines = lines.where(F.col("oprt_bed") == advisor)
    tax = F.lit(TAX_FACTOR).cast("decimal(3,2)")
    return lines.select("chra_mvnr", "chra_pos", "chra_chco", "counter_usd",
                        money(F.col("counter_usd") * tax).alias("counter_with_tax_usd"))


def cross_report_consistency(rows: DataFrame, priced: DataFrame) -> DataFrame:
    """Net per branch from the revenue page against the charges page.

    Both sides are restricted to the same billable USD contracts; each is
    aggregated per branch and the two are stacked and merged, so a branch
    on one side only shows 0 on the other.
    """
    summary = rows.groupBy(F.col("brnc_code_handover").alias("brnc_code")).agg(
        F.sum(F.col("gross_usd") - F.col("discount_usd")).alias("s"))
    keep = rows.select(F.col("rntl_mvnr").alias("chra_mvnr"), F.col("brnc_code_handover").alias("brnc_code"),
                       F.coalesce(F.col("discount_usd"), F.lit(0)).alias("_disc"))
    per_contract = priced.groupBy("chra_mvnr").agg(F.sum("line_usd").alias("_l"))
    lines = per_contract.join(keep, "chra_mvnr").groupBy("brnc_code").agg(
        (F.sum("_l") - F.sum("_disc")).alias("l"))
    stacked = (summary.select("brnc_code", F.col("s").cast("decimal(28,2)").alias("s"), F.lit(None).cast("decimal(28,2)").alias("l"))
               .unionByName(lines.select("brnc_code", F.lit(None).cast("decimal(28,2)").alias("s"),
                                         F.col("l").cast("decimal(28,2)").alias("l"))))
    m = stacked.groupBy("brnc_code").agg(F.coalesce(F.sum("s"), F.lit(0)).alias("s"),
                                         F.coalesce(F.sum("l"), F.lit(0)).alias("l"))
    return m.select("brnc_code", F.col("s").cast("decimal(28,2)").alias("summary_net_usd"),
                    F.col("l").cast("decimal(28,2)").alias("lines_net_usd"),
                    (F.col("l") - F.col("s")).cast("decimal(28,2)").alias("difference"))
