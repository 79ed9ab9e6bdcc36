"""Revision-aware billing: current lines, summary, prepaid split and tax."""

from fleetledger.operators import billing

from .frames import CHARGE_COLS, RENTAL_COLS, RES_CHARGE_COLS, D, charge, rental, res_charge


def charges(spark, rows):
    return spark.createDataFrame(rows, CHARGE_COLS)


def test_latest_revision_drops_positions_missing_from_top_revision(spark):
    c = charges(spark, [charge(1, 0, "M", p, "T", 10) for p in (1, 2, 3)] + [charge(1, 1, "M", p, "T", 12) for p in (1, 2)])
    out = billing.latest_contract_lines(c).select("chra_konr", "chra_pos").collect()
    assert sorted(out) == [(1, 1), (1, 2)]


def test_latest_revision_keeps_serials_and_repeats_and_drops_null_keys(spark):
    rows = [charge(1, 2, "M", 1, "T", 10, mser=0), charge(1, 2, "M", 1, "T", 10, mser=1),
            charge(1, 2, "M", 1, "T", 10, mser=1), charge(1, 2, None, 2, "T", 10), charge(1, 2, "M", None, "T", 10),
            charge(1, None, "M", 3, "T", 99)]
    out = billing.latest_contract_lines(charges(spark, rows)).collect()
    assert len(out) == 3 and {r.chra_mser for r in out} == {0, 1}


def test_document_whose_top_revision_has_only_null_positions_yields_nothing(spark):
    rows = [charge(1, 0, "M", 1, "T", 10), charge(1, 1, "M", None, "T", 10)]
    assert billing.latest_contract_lines(charges(spark, rows)).count() == 0


def test_golden_contract_summary(spark):
    # Made-up lines reproducing the published worked example: base 475.20,
    # extras 253.33, discount 33.61, tax 132.03.
    lines = charges(spark, [charge(7, 0, "M", 1, "T", 475.20), charge(7, 0, "S", 2, "BF", 200.00),
                            charge(7, 0, "S", 3, "AD", 53.33)])
    rentals = spark.createDataFrame([rental(7, revenue=694.92, tax=132.03, discount=33.61)], RENTAL_COLS)
    r = billing.contract_summary(billing.latest_contract_lines(lines), rentals).first()
    assert (r.base_usd, r.extras_usd, r.gross_usd) == (D("475.20"), D("253.33"), D("728.53"))
    assert (r.discount_usd, r.net_usd, r.tax_usd, r.total_usd) == (D("33.61"), D("694.92"), D("132.03"), D("826.95"))


def test_unknown_code_counts_in_gross_only(spark):
    lines = charges(spark, [charge(8, 0, "M", 1, "T", 100), charge(8, 0, "S", 2, "ZZ", 10)])
    rentals = spark.createDataFrame([rental(8, revenue=110)], RENTAL_COLS)
    r = billing.contract_summary(billing.latest_contract_lines(lines), rentals).first()
    assert r.base_usd == D(100) and r.extras_usd is None and r.gross_usd == D(110)


def test_non_usd_contract_has_no_header_figures(spark):
    lines = charges(spark, [charge(9, 0, "M", 1, "T", 100, cur="COP")])
    rentals = spark.createDataFrame([rental(9, cur="COP", revenue=100)], RENTAL_COLS)
    r = billing.contract_summary(billing.latest_contract_lines(lines), rentals).first()
    assert r.gross_usd is None and r.net_usd is None and r.total_usd is None


def _split(spark, contract_rows, reserved_rows, rental_rows):
    c = billing.latest_contract_lines(charges(spark, contract_rows))
    r = billing.latest_reservation_lines(spark.createDataFrame(reserved_rows, RES_CHARGE_COLS))
    return billing.prepaid_split(c, r, spark.createDataFrame(rental_rows, RENTAL_COLS))


def test_prepaid_split_cases(spark):
    contract = [charge(1, 0, "M", 1, "BF", 100), charge(2, 0, "M", 1, "T", 100), charge(2, 0, "M", 2, "T", 30),
                charge(3, 0, "S", 1, "SL", 20), charge(4, 0, "M", 1, "T", 50)]
    reserved = [res_charge(11, 0, "M", 1, "BF", 60), res_charge(12, 0, "M", 1, "T", 100),
                res_charge(13, 0, "M", 1, "SL", 20), res_charge(13, 0, "M", 1, "SL", 20)]
    rentals = [rental(1, resn=11), rental(2, resn=12), rental(3, resn=13), rental(4, resn=0)]
    out = {(r.chra_mvnr, r.chra_pos): r for r in _split(spark, contract, reserved, rentals).collect()}
    assert (out[(1, 1)].prepaid_rental, out[(1, 1)].counter_rental) == (D(60), D(40))
    assert out[(2, 1)].counter_rental == D(0) and out[(2, 2)].counter_rental == D(-70)
    assert out[(3, 1)].in_reservation is True and out[(3, 1)].prepaid_rental == D(0)
    assert out[(4, 1)].in_reservation is None and out[(4, 1)].prepaid_rental == D(0)
    for r in out.values():
        assert r.prepaid_rental + r.counter_rental == r.chra_value_rental


def test_prepaid_split_uses_only_current_reservation_revision(spark):
    reserved = [res_charge(11, 0, "M", 1, "T", 80), res_charge(11, 1, "M", 1, "T", 50)]
    out = _split(spark, [charge(1, 0, "M", 1, "T", 100)], reserved, [rental(1, resn=11)]).first()
    assert out.prepaid_rental == D(50)


def test_charge_tax_defaults_to_19(spark):
    lines = billing.latest_contract_lines(charges(spark, [charge(1, 0, "M", 1, "T", 100, local=400000),
                                                          charge(2, 0, "M", 1, "T", 100, cur="COP")]))
    rentals = spark.createDataFrame([rental(1, tax_pct=0)], RENTAL_COLS)
    out = {r.chra_mvnr: r for r in billing.charge_tax(lines, rentals).collect()}
    assert out[1].value_with_tax_rental == D(100) and out[1].value_with_tax_local == D(400000)
    assert out[2].value_with_tax_rental == D(119) and out[2].value_with_tax_usd is None


def test_extras_rollup_lists_codes_in_position_order(spark):
    rows = [charge(1, 0, "S", 2, "BF", 10), charge(1, 0, "S", 1, "AD", 5), charge(1, 0, "S", 3, "ZZ", 1),
            charge(1, 0, "M", 4, "T", 100), charge(1, 0, "S", 5, None, 1)]
    r = billing.extras_rollup(billing.latest_contract_lines(charges(spark, rows))).first()
    assert r.codes == "AD, BF, ZZ"
    assert r.categories == "COBERTURA,EXTRA,OTROS"
    assert r.descriptions.split("; ")[2] == "ZZ"


def test_charge_key_health_counts(spark):
    rows = [charge(1, 0, "M", 1, "T", 10), charge(1, 0, "M", 1, "T", 10), charge(2, None, None, None, "T", 1)]
    rentals = spark.createDataFrame([rental(1)], RENTAL_COLS)
    r = billing.charge_key_health(charges(spark, rows), rentals).first()
    assert (r.lines, r.null_revision, r.null_side, r.null_position, r.repeated_rows, r.orphan_lines, r.documents) == (
        3, 1, 1, 1, 1, 1, 2)
