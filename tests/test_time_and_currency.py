"""Calendar, daily rates, as-of lookup, conversion and interval expansion."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from fleetledger.operators import fx, intervals

from .frames import RENTAL_COLS, D, day, rental

FX = "vigenciadesde date, vigenciahasta date, valor decimal(14,4), unidad string"


def test_weekend_range_gives_three_days_and_one_publication(spark):
    rates = spark.createDataFrame([(day("2026-10-03"), day("2026-10-05"), D("3900.5"), None)], FX)
    out = sorted(fx.daily_fx(rates).collect())
    assert [r.day for r in out] == [day("2026-10-03"), day("2026-10-04"), day("2026-10-05")]
    assert [r.is_publication_day for r in out] == [True, False, False]


def test_reversed_range_gives_no_days_and_overlap_fails(spark):
    rates = spark.createDataFrame([(day("2026-10-05"), day("2026-10-03"), D(1), None)], FX)
    assert fx.daily_fx(rates).count() == 0
    overlapping = spark.createDataFrame([(day("2026-10-01"), day("2026-10-03"), D(1), None),
                                         (day("2026-10-03"), day("2026-10-04"), D(2), None)], FX)
    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        fx.daily_fx(overlapping).collect()
    assert "2026-10-03" in str(err.value)


def test_conversion_missing_day_null_or_latest(spark):
    rates = spark.createDataFrame([(day("2026-10-01"), day("2026-10-01"), D("3593.17"), None),
                                   (day("2026-10-05"), day("2026-10-05"), D("4000"), None)], FX)
    rentals = spark.createDataFrame([rental(1, revenue=694.92, tax=0, handover="2026-10-01 09:00:00"),
                                     rental(2, revenue=10, handover="2026-10-03 09:00:00")], RENTAL_COLS)
    null = {r.rntl_mvnr: r for r in fx.usd_to_local(rentals, rates, "null").collect()}
    assert null[1].net_local == D(2496966) and null[2].rate is None and null[2].net_local is None
    latest = {r.rntl_mvnr: r for r in fx.usd_to_local(rentals, rates, "latest").collect()}
    assert latest[2].rate == D(4000) and latest[2].net_local == D(40000)


def test_rate_as_of_never_uses_a_later_publication(spark):
    rates = spark.createDataFrame([(day("2026-10-01"), day("2026-10-02"), D(1), None),
                                   (day("2026-10-04"), day("2026-10-06"), D(2), None)], FX)
    days = spark.createDataFrame([(day("2026-09-30"),), (day("2026-10-03"),), (day("2026-10-04"),)], "day date")
    out = {r.day: (r.rate_date, r.rate) for r in fx.rate_as_of(days, rates).collect()}
    assert out[day("2026-09-30")] == (None, None)
    assert out[day("2026-10-03")] == (day("2026-10-01"), D(1))
    assert out[day("2026-10-04")] == (day("2026-10-04"), D(2))


def test_rental_days_same_day_reversed_open_and_unknown(spark):
    rows = [rental(1, handover="2026-10-01 08:00:00", ret="2026-10-01 20:00:00"),
            rental(2, handover="2026-10-05 08:00:00", ret="2026-10-03 20:00:00"),
            rental(3, handover="2026-10-30 08:00:00", ret=None),
            rental(4, handover="2026-10-31 08:00:00", ret="1899-12-31 00:00:00"),
            rental(5, handover=None)]
    out = intervals.rental_days(spark.createDataFrame(rows, RENTAL_COLS), dt.date(2026, 11, 1)).collect()
    per = {}
    for r in out:
        per.setdefault(r.rntl_mvnr, []).append(r.day)
    assert per[1] == [day("2026-10-01")] and 2 not in per and 5 not in per
    assert sorted(per[3]) == [day("2026-10-30"), day("2026-10-31"), day("2026-11-01")]
    assert sorted(per[4]) == [day("2026-10-31"), day("2026-11-01")]
