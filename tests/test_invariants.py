"""Cross-plan laws on the small-scale tables: totals agree, folds are idempotent,
results do not depend on partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from fleetledger.plans import jobs, queries


def test_commission_detail_sums_to_the_advisors_base(spark, sf001):
    detail = queries.commission_detail(spark, sf001, advisor=None)
    total = detail.agg(F.sum("counter_usd")).first()[0]
    rows = queries.advisor_commissions(spark, sf001).where(F.col("oprt_bed").isNotNull())
    best = rows.orderBy(F.desc_nulls_last("base_usd"), "oprt_bed").first()
    assert total == best.base_usd


def test_prepaid_plus_counter_is_the_line(spark, sf001):
    bad = queries.prepaid_split(spark, sf001).where(
        F.col("prepaid_rental") + F.col("counter_rental") != F.col("chra_value_rental")).count()
    assert bad == 0


def test_listing_positions_are_one_to_n(spark, sf001):
    pos = [r.position for r in queries.contract_listing(spark, sf001).collect()]
    assert sorted(pos) == list(range(1, len(pos) + 1))


def test_trend_totals_do_not_depend_on_branch_split(spark, sf001):
    by = queries.daily_trend(spark, sf001, by_branch=True).groupBy("day").agg(F.sum("rentals").alias("r"))
    flat = queries.daily_trend(spark, sf001, by_branch=False).select("day", F.col("rentals").alias("r"))
    assert sorted(by.collect()) == sorted(flat.collect())


def test_cross_report_difference_is_the_uncovered_lines(spark, sf001):
    rows = queries.cross_report_consistency(spark, sf001).collect()
    for r in rows:
        assert r.difference == r.lines_net_usd - r.summary_net_usd


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(queries.daily_branch_close(spark, sf001).collect(), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(queries.daily_branch_close(spark, sf001).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_model_rebuild_is_idempotent(spark, sf0001):
    first = {r.table_name: r.rows for r in jobs.silver_build(spark, sf0001).collect()}
    second = {r.table_name: r.rows for r in jobs.silver_build(spark, sf0001).collect()}
    assert first == second and first["contract_summary"] > 0 and first["dim_dates"] == 4018
    assert min(first[name] for name in ("dim_partners", "dim_agencies", "dim_rate_plans")) > 0


def test_scheduled_refresh_builds_after_a_clean_refresh(spark, sf0001):
    rows = jobs.scheduled_refresh(spark, sf0001, dt.date(2026, 11, 1)).collect()
    assert not [r for r in rows if r.status in ("ERROR", "BLOCKED")]
    assert any(r.step == "build" and r.table_name == "daily_branch_close" for r in rows)


def test_rentals_full_is_one_row_per_rental_and_agrees_with_its_parts(spark, sf001):
    full = queries.rentals_full(spark, sf001)
    rows = {r.rntl_mvnr: r for r in full.collect()}
    assert len(rows) == queries.sentinel_cleanup(spark, sf001).count()
    for r in queries.money_projection(spark, sf001).collect():
        f = rows[r.rntl_mvnr]
        assert (f.base_local, f.total_usd, f.daily_rate_usd) == (r.base_local, r.total_usd, r.daily_rate_usd)
    rolled = [r for r in queries.extras_rollup(spark, sf001).collect() if r.rntl_mvnr in rows]
    assert rolled
    for r in rolled:
        assert rows[r.rntl_mvnr].extras_codes == r.codes and rows[r.rntl_mvnr].extras_local == r.total_local
    for r in queries.class_change(spark, sf001).collect():
        assert rows[r.rntl_mvnr].class_change == r.class_change
    for r in queries.collection_channel(spark, sf001).collect():
        assert rows[r.rntl_mvnr].collection_channel == r.channel
