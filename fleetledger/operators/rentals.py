"""Rental contracts: sentinels, money projection, classification and enrichment."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DUMMY_CUSTOMER, DUMMY_VEHICLE, UNKNOWN_DATE
from ..functions.classes import class_change as class_change_expr
from ..functions.classes import decode_class_columns
from ..functions.frames import left_join_spreading_nulls
from ..functions.money import money, usd_only


def real_vehicle(c: Column) -> Column:
    """True for a vehicle id that is neither NULL nor the dummy vehicle."""
    return c.isNotNull() & (c != F.lit(DUMMY_VEHICLE))


def return_date(c: Column) -> Column:
    """Date of a return timestamp; NULL when unknown (NULL or 1899-12-31)."""
    d = F.to_date(c)
    return F.when(d != F.lit(UNKNOWN_DATE), d)


def sentinel_cleanup(rentals: DataFrame) -> DataFrame:
    """Turn the source's sentinels into NULLs and flags."""
    return rentals.select(
        "rntl_mvnr",
        F.when(F.col("rsrv_resn") != 0, F.col("rsrv_resn")).alias("rsrv_resn"),
        return_date(F.col("rntl_return_date")).alias("return_date"),
        F.coalesce(F.col("cstm_kdnr") == F.lit(DUMMY_CUSTOMER), F.lit(False)).alias("dummy_customer"),
        F.coalesce(F.col("vhcl_int_num") == F.lit(DUMMY_VEHICLE), F.lit(False)).alias("dummy_vehicle"),
    )


def money_projection(rentals: DataFrame) -> DataFrame:
    """Header money in local, contract and USD figures, rounded as reported."""
    return rentals.select("rntl_mvnr", *[c.alias(name) for name, c in money_columns().items()])


def money_columns() -> dict[str, Column]:
    """The figures of the money projection by name, from a rental's columns.

    Local amounts round to 0 decimals, others to 2 and rates to 4; USD
    figures exist only for USD contracts; daily rates divide by rental days
    and are NULL for 0 or NULL days.
    """
    usd = F.col("rntl_rental_currency_code") == F.lit("USD")
    days = F.when(F.col("rntl_rental_days") != 0, F.col("rntl_rental_days"))
    return {
        "base_local": money("rntl_revenue_main_local", 0),
        "total_local": money("rntl_revenue_local_currency", 0),
        "discount_local": money(F.coalesce(F.col("rntl_distount_local"), F.lit(0)), 0),
        "total_rental": money("rntl_revenue_rental"),
        "tax_local": money(F.col("rntl_tax_rental") * F.col("rntl_exchange_rate_rental"), 0),
        "rate_rental": money("rntl_exchange_rate_rental", 4, 13),
        "base_usd": F.when(usd, money("rntl_revenue_main_rental")),
        "total_usd": F.when(usd, money("rntl_revenue_rental")),
        "daily_rate_usd": F.when(usd, money(F.try_divide(F.col("rntl_revenue_main_rental"), days))),
        "daily_rate_local": money(F.try_divide(F.col("rntl_revenue_main_local"), days), 0),
    }


def _reservation_of(reservations: DataFrame, *cols: str) -> DataFrame:
    """Reservation attributes keyed for a join on the rental's reservation."""
    return reservations.select(F.col("rsrv_resn").alias("_res_key"), *cols)


def _with_reservation(rentals: DataFrame, reservations: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Attach reservation columns; walk-ins (reservation 0) bypass the join."""
    res = reservations.where(F.col("rsrv_resn") > 0).select(
        F.col("rsrv_resn").alias("_res_key"), *[F.col(src).alias(dst) for src, dst in cols.items()])
    keyed = rentals.withColumn("_rental_res", F.when(F.col("rsrv_resn") > 0, F.col("rsrv_resn")))
    return left_join_spreading_nulls(keyed, res, ["_rental_res"], ["_res_key"], ["rntl_mvnr"]).drop("_res_key", "_rental_res")


def class_change(rentals: DataFrame, reservations: DataFrame) -> DataFrame:
    """Delivered class against reserved class: MATCH, UPGRADE, DOWNGRADE or LATERAL."""
    j = _with_reservation(rentals.select("rntl_mvnr", "rsrv_resn", "vhgr_crs"), reservations,
                          {"vhgr_crs": "reserved_class"})
    return j.select(
        "rntl_mvnr", "reserved_class",
        F.col("vhgr_crs").alias("delivered_class"),
        class_change_expr(F.col("reserved_class"), F.col("vhgr_crs")).alias("class_change"))


def collection_channel_expr(prepaid_flag: Column, agency_type: Column) -> Column:
    return (F.when(prepaid_flag == 1, F.lit("CENTRAL_PREPAID"))
            .when(agency_type == F.lit("Wholesaler"), F.lit("WHOLESALER"))
            .otherwise(F.lit("COUNTER")))


def collection_channel(rentals: DataFrame, reservations: DataFrame) -> DataFrame:
    """Who collected the rate: central prepayment, a wholesaler, or the counter."""
    j = _with_reservation(rentals.select("rntl_mvnr", "rsrv_resn", "rntl_agency1_type"),
                          reservations, {"rsrv_prepaid_flg": "_prepaid"})
    return j.select("rntl_mvnr",
                    collection_channel_expr(F.col("_prepaid"), F.col("rntl_agency1_type")).alias("channel"))


def vehicle_lookup(vehicles: DataFrame) -> DataFrame:
    """Plate and model of each real vehicle, keyed for a join from rentals."""
    model = F.trim(F.concat(F.coalesce(F.col("vhmd_brand_name"), F.lit("")), F.lit(" "),
                            F.coalesce(F.col("vhmd_generic_model"), F.lit(""))))
    return vehicles.where(real_vehicle(F.col("vhcl_int_num"))).select(
        F.col("vhcl_int_num").alias("_veh_key"),
        F.col("vhcl_plate").alias("plate"),
        model.alias("vehicle"))


def with_vehicle(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rentals with ``plate`` and ``vehicle`` (model) of their vehicle.

    Vehicles grow with the fleet, so this is a plain join: adaptive
    execution broadcasts the vehicle side once its real size is known to
    be small, and shuffles otherwise.
    """
    v = vehicle_lookup(vehicles)
    keyed = rentals.withColumn("_rental_veh", F.when(real_vehicle(F.col("vhcl_int_num")), F.col("vhcl_int_num")))
    return left_join_spreading_nulls(keyed, v, ["_rental_veh"], ["_veh_key"], ["rntl_mvnr"]).drop("_veh_key", "_rental_veh")


def billable_expr() -> Column:
    """A plate that is not blank and a positive total with tax."""
    plate_ok = F.trim(F.coalesce(F.col("plate"), F.lit(""))) != F.lit("")
    total = F.coalesce(F.col("rntl_revenue_rental"), F.lit(0)) + F.coalesce(F.col("rntl_tax_rental"), F.lit(0))
    return plate_ok & (total > 0)


def billable_contracts(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Contracts that were actually rented (no no-shows or cancellations)."""
    j = with_vehicle(rentals.select("rntl_mvnr", "vhcl_int_num", "rntl_revenue_rental", "rntl_tax_rental"),
                     vehicles)
    total = (F.coalesce(F.col("rntl_revenue_rental"), F.lit(0))
             + F.coalesce(F.col("rntl_tax_rental"), F.lit(0))).cast("decimal(18,2)")
    return j.where(billable_expr()).select("rntl_mvnr", "plate", total.alias("total_with_tax_rental"))


def report_rentals(rentals: DataFrame, vehicles: DataFrame, date_from: dt.date | None = None,
                   date_to: dt.date | None = None, branches: Sequence[int] = (),
                   classes: Sequence[str] = (), channels: Sequence[str] = (),
                   usd_only_: bool = True) -> DataFrame:
    """Billable rentals in a report's scope.

    USD contracts (unless ``usd_only_`` is off), handover date in the
    inclusive range, and optional branch, delivered-class and channel
    lists where an empty list means all. Filters come before the vehicle
    join so they reach the Parquet scan.
    """
    r = rentals
    hd = F.to_date("rntl_handover_date")
    if usd_only_:
        r = r.where(F.col("rntl_rental_currency_code") == F.lit("USD"))
    if date_from is not None:
        r = r.where(hd >= F.lit(date_from))
    if date_to is not None:
        r = r.where(hd <= F.lit(date_to))
    if branches:
        r = r.where(F.col("brnc_code_handover").isin(list(branches)))
    if classes:
        r = r.where(F.col("vhgr_crs").isin(list(classes)))
    if channels:
        r = r.where(F.col("rntl_scd_level1").isin(list(channels)))
    return with_vehicle(r, vehicles).where(billable_expr())


def rentals_enriched(rentals: DataFrame, branches: DataFrame, vehicles: DataFrame,
                     reservations: DataFrame) -> DataFrame:
    """Rentals with both branch names, plate, model and reserved class.

    Branches are a fixed handful of rows, so they are broadcast; the two
    roles of the branch dimension are two broadcast lookups.
    """
    b = F.broadcast(branches.select("brnc_code", "brnc_name"))
    r = rentals.select("rntl_mvnr", "rsrv_resn", "vhcl_int_num", "brnc_code_handover",
                       "brnc_code_return", "vhgr_crs")
    r = r.join(b.select(F.col("brnc_code").alias("_hb"), F.col("brnc_name").alias("handover_branch")),
               r["brnc_code_handover"] == F.col("_hb"), "left")
    r = r.join(b.select(F.col("brnc_code").alias("_rb"), F.col("brnc_name").alias("return_branch")),
               r["brnc_code_return"] == F.col("_rb"), "left")
    r = with_vehicle(r, vehicles)
    r = _with_reservation(r, reservations, {"vhgr_crs": "reserved_class"})
    return r.select("rntl_mvnr", "handover_branch", "return_branch", "plate", "vehicle",
                    F.col("vhgr_crs").alias("delivered_class"), "reserved_class")


def partners(parties: DataFrame) -> DataFrame:
    """The corporate customers among the parties, keyed by customer number."""
    return parties.where(F.col("party_kind") == "PARTNER").select(
        F.col("party_id").alias("prtn_kdnr"), F.trim("party_name").alias("prtn_name"), F.trim("party_subsidiary_name").alias("prtn_subsidiary_name"),
        F.trim("party_parent_name").alias("prtn_parent_name"), F.col("party_country").alias("prtn_country_code"))


def agencies(parties: DataFrame) -> DataFrame:
    """The agencies among the parties, keyed by agency number; only their subsidiary has a name."""
    return parties.where(F.col("party_kind") == "AGENCY").select(
        F.col("party_id").alias("agnc_age"), F.trim("party_subsidiary_name").alias("agnc_subsidiary_name"), "agency_type")


def rentals_full(rentals: DataFrame, reservations: DataFrame, branches: DataFrame, vehicles: DataFrame,
                 vehicle_groups: DataFrame, contract_lines: DataFrame, parties: DataFrame, keep: Sequence[str] = (),
                 arrange: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """One wide row per contract.

    Planned and actual dates, both branches, vehicle and model, both
    classes with the delivered class decoded, the corporate customer and the
    agency by name, channel levels, payment methods, the money projection,
    class change, collection channel and the secondary-side extras of the
    current revision. The dummy customer is no one, so no partner either.
    ``keep`` names further columns of the rentals to return.

    The few vehicle and reservation columns are looked up by themselves, so the
    wide rentals are shuffled only once, for them and the extras. Names come
    last, so they aren't shuffled. ``arrange`` may deal the rows out before that,
    as they are to be written.
    """
    known = partners(parties).where(F.col("prtn_kdnr") != F.lit(DUMMY_CUSTOMER))
    b = F.broadcast(branches.select("brnc_code", "brnc_name"))
    g = F.broadcast(vehicle_groups.select(F.col("vhgr_crs").alias("_g"),
                                          F.col("vhgr_category_level1").alias("class_level1"),
                                          F.col("vhgr_category_level2").alias("class_level2"),
                                          F.col("vhgr_category_level3").alias("class_level3")))
    looked_up = with_vehicle(rentals.select("rntl_mvnr", "rsrv_resn", "vhcl_int_num"), vehicles)
    looked_up = _with_reservation(looked_up, reservations, {
        "vhgr_crs": "reserved_class", "rsrv_prepaid_flg": "reservation_prepaid_flg",
        "rsrv_date": "booked_at", "rsrv_handover_date": "planned_handover",
        "rsrv_return_date": "planned_return", "rate_prl": "rate_plan",
        "rsrv_prepaid_value_local": "prepaid_value_local"}).drop("rsrv_resn", "vhcl_int_num").withColumnRenamed("rntl_mvnr", "_m")
    extras = extras_rollup_frame(contract_lines).withColumnRenamed("rntl_mvnr", "_x")
    r = arrange(rentals.join(looked_up, F.col("rntl_mvnr") == F.col("_m"), "left").join(extras, F.col("rntl_mvnr") == F.col("_x"), "left"))
    r = r.join(b.select(F.col("brnc_code").alias("_hb"), F.col("brnc_name").alias("handover_branch")),
               r["brnc_code_handover"] == F.col("_hb"), "left")
    r = r.join(b.select(F.col("brnc_code").alias("_rb"), F.col("brnc_name").alias("return_branch")),
               r["brnc_code_return"] == F.col("_rb"), "left")
    r = r.join(g, r["vhgr_crs"] == F.col("_g"), "left")
    r = r.join(F.broadcast(known), r["cstm_kdnr"] == F.col("prtn_kdnr"), "left")
    r = r.join(F.broadcast(agencies(parties).drop("agency_type")), r["agnc_age_agency1"] == F.col("agnc_age"), "left")
    decoded = decode_class_columns(F.col("vhgr_crs"))
    return r.select(
        "rntl_mvnr",
        F.when(F.col("rsrv_resn") != 0, F.col("rsrv_resn")).alias("rsrv_resn"),
        "rntl_status", "booked_at", "planned_handover", "planned_return",
        F.col("rntl_handover_datm").alias("handover_at"),
        F.col("rntl_return_datm").alias("return_at"),
        F.to_date("rntl_handover_date").alias("handover_day"),
        return_date(F.col("rntl_return_date")).alias("return_day"),
        "rntl_rental_days",
        "brnc_code_handover", "handover_branch", "brnc_code_return", "return_branch",
        F.when(real_vehicle(F.col("vhcl_int_num")), F.col("vhcl_int_num")).alias("vhcl_int_num"),
        "plate", "vehicle",
        F.col("vhgr_crs").alias("delivered_class"), "class_level1", "class_level2", "class_level3",
        decoded["label"].alias("delivered_class_label"),
        "reserved_class",
        class_change_expr(F.col("reserved_class"), F.col("vhgr_crs")).alias("class_change"),
        F.when(F.col("cstm_kdnr") != F.lit(DUMMY_CUSTOMER), F.col("cstm_kdnr")).alias("cstm_kdnr"),
        F.col("prtn_name").alias("partner_name"), F.col("prtn_subsidiary_name").alias("partner_subsidiary"),
        F.col("prtn_parent_name").alias("partner_group"), F.col("prtn_country_code").alias("partner_country"),
        F.col("prtn_kdnr").isNotNull().alias("is_business_customer"),
        "agnc_age_agency1", F.col("agnc_subsidiary_name").alias("agency_name"), "rntl_agency1_type",
        collection_channel_expr(F.col("reservation_prepaid_flg"), F.col("rntl_agency1_type")).alias("collection_channel"),
        "rntl_scd_level0", "rntl_scd_level1", "rntl_scd_level2",
        "rntl_payment_type", "rntl_payment_type_code", "rntl_payment_type_s", "rntl_payment_type_s_code",
        "oprt_bed", "oprt_bed_checkout", "rate_plan", "prepaid_value_local",
        "rntl_rental_currency_code",
        *[c.alias(name) for name, c in money_columns().items()],
        usd_only(money("rntl_tax_rental"), "rntl_rental_currency_code").alias("tax_usd"),
        usd_only(money(F.coalesce(F.col("rntl_discount_rental"), F.lit(0))), "rntl_rental_currency_code").alias("discount_usd"),
        usd_only(money("rntl_discount_main_rental"), "rntl_rental_currency_code").alias("discount_main_usd"),
        usd_only(money("rntl_discount_secondary_rental"), "rntl_rental_currency_code").alias("discount_secondary_usd"),
        "rntl_tax_percentage_m",
        F.col("codes").alias("extras_codes"), F.col("categories").alias("extras_categories"),
        F.col("total_local_x").alias("extras_local"),
        *keep,
    )


def extras_rollup_frame(contract_lines: DataFrame) -> DataFrame:
    """The secondary-side extras rollup, renamed for joining into the wide mart."""
    from .billing import extras_rollup

    return extras_rollup(contract_lines).withColumnRenamed("total_local", "total_local_x").drop("descriptions")


def rate_plan_at_booking(reservations: DataFrame, plans: DataFrame) -> DataFrame:
    """Each reservation with the rate-plan version valid when it was booked.

    Versions are half-open ``[rate_gdat, rate_next_gdat)``; the last runs
    open. An equi-join on the plan code with the range as a join
    condition: the version table is small per plan, and adaptive
    execution broadcasts it when its measured size allows.
    """
    p = plans.select(F.col("rate_prl").alias("_plan"), "rate_gdat", "rate_next_gdat", "rate_type", "rate_designation")
    cond = ((reservations["rate_prl"] == p["_plan"]) & (p["rate_gdat"] <= reservations["rsrv_date"])
            & (p["rate_next_gdat"].isNull() | (reservations["rsrv_date"] < p["rate_next_gdat"])))
    return reservations.join(p, cond).select("rsrv_resn", "rate_prl", "rsrv_date", "rate_gdat", "rate_next_gdat",
                                             "rate_type", "rate_designation")
