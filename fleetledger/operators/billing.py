"""Revision-aware billing over the two charge ledgers.

Each correction of a contract or reservation re-issues all of that
document's charge lines under a higher revision number, so only the lines
of a document's highest revision are current. A position missing from the
top revision has been removed.

Scale notes: the top revision is found with a partially aggregated
``max`` per document and applied with a semi join on (document, revision).
Hash-partitioning that join on both keys spreads a document re-billed
thousands of times (the long-term lease holds about a tenth of all lines)
over many tasks, where a window over the document would put all its lines
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_TAX_PCT
from ..functions.charge_types import BASE_RATE_CODE, KNOWN_CODES, category_of, description_of
from ..functions.frames import left_join_spreading_nulls, merge_single_rows
from ..functions.money import money, usd_only

# Column names of the two ledgers.
CONTRACT_LEDGER = dict(doc="chra_mvnr", rev="chra_konr", side="chra_inty", pos="chra_pos",
                       code="chra_chco", value_rental="chra_value_rental",
                       value_local="chra_value_local", currency="rntl_rental_currency_code")
RESERVATION_LEDGER = dict(doc="chrs_resn", rev="chrs_konr", side="chrs_inty", pos="chrs_pos",
                          code="chrs_chco", value_rental="chrs_value_rental",
                          value_local="chrs_value_local", currency="rsrv_rental_currency_code")


def latest_revision(lines: DataFrame, doc: str, rev: str, side: str, pos: str) -> DataFrame:
    """Keep every line at its document's highest non-NULL revision.

    Lines with a NULL side, position or revision are dropped; lines that
    differ only in a serial number, and exact repeats, all stay. Lines that
    carry their document's ``_top_rev`` are compared with it in place.
    """
    kept = lines.where(F.col(side).isNotNull() & F.col(pos).isNotNull() & F.col(rev).isNotNull())
    if "_top_rev" in lines.columns:
        return kept.where(F.col(rev) == F.col("_top_rev")).drop("_top_rev")
    top = (lines.where(F.col(rev).isNotNull())
           .groupBy(doc).agg(F.max(rev).alias("_top_rev"))
           .withColumnRenamed(doc, "_top_doc"))
    cond = (kept[doc] == top["_top_doc"]) & (kept[rev] == top["_top_rev"])
    return kept.join(top, cond, "left_semi")


def latest_contract_lines(rental_charges: DataFrame) -> DataFrame:
    c = CONTRACT_LEDGER
    return latest_revision(rental_charges, c["doc"], c["rev"], c["side"], c["pos"])


def latest_reservation_lines(reservation_charges: DataFrame) -> DataFrame:
    r = RESERVATION_LEDGER
    return latest_revision(reservation_charges, r["doc"], r["rev"], r["side"], r["pos"])


def contract_summary(contract_lines: DataFrame, rentals: DataFrame) -> DataFrame:
    """One billing row per contract that has current lines, in USD.

    Base is the sum of base-rate lines, extras of the other known codes;
    unknown codes count in gross only. Discount, net and tax come from the
    rental header and only for USD rentals; total = net + tax.
    """
    usd = usd_only("chra_value_rental", "rntl_rental_currency_code")
    code = F.col("chra_chco")
    is_extra = category_of(code).isNotNull() & (code != F.lit(BASE_RATE_CODE))
    sums = (contract_lines
            .groupBy("chra_mvnr")
            .agg(F.sum(F.when(code == F.lit(BASE_RATE_CODE), usd)).alias("_base"),
                 F.sum(F.when(is_extra, usd)).alias("_extras"),
                 F.sum(usd).alias("_gross")))
    header = rentals.select(
        F.col("rntl_mvnr").alias("chra_mvnr"),
        (F.col("rntl_rental_currency_code") == F.lit("USD")).alias("_is_usd"),
        "rntl_discount_rental", "rntl_revenue_rental", "rntl_tax_rental")
    joined = sums.join(header, "chra_mvnr", "left")
    is_usd = F.coalesce(F.col("_is_usd"), F.lit(False))
    net = F.when(is_usd, money("rntl_revenue_rental"))
    tax = F.when(is_usd, money("rntl_tax_rental"))
    return joined.select(
        F.col("chra_mvnr").alias("rntl_mvnr"),
        money("_base").alias("base_usd"),
        money("_extras").alias("extras_usd"),
        money("_gross").alias("gross_usd"),
        F.when(is_usd, money(F.coalesce(F.col("rntl_discount_rental"), F.lit(0)))).alias("discount_usd"),
        net.alias("net_usd"),
        tax.alias("tax_usd"),
        (net + tax).cast("decimal(18,2)").alias("total_usd"),
    )


def extras_rollup(contract_lines: DataFrame) -> DataFrame:
    """Per contract: the secondary-side codes of the current revision.

    ``codes`` lists non-NULL codes by position then serial (repeats kept),
    ``categories`` the distinct categories (``OTROS`` for unknown codes),
    ``descriptions`` each listed code's description (the code when
    unknown), and ``total_local`` the rounded local total.
    """
    s = contract_lines.where(F.col("chra_inty") == F.lit("S"))
    code = F.col("chra_chco")
    entry = F.when(code.isNotNull(), F.struct(
        F.col("chra_pos").alias("p"), F.col("chra_mser").alias("m"), code.alias("c"),
        F.coalesce(description_of(code), code).alias("d")))
    cat = F.coalesce(category_of(code), F.lit("OTROS"))
    agg = s.groupBy("chra_mvnr").agg(
        F.array_sort(F.collect_list(entry)).alias("_e"),
        F.array_sort(F.collect_set(cat)).alias("_cats"),
        F.sum("chra_value_local").alias("_local"))
    return agg.select(
        F.col("chra_mvnr").alias("rntl_mvnr"),
        F.array_join(F.transform("_e", lambda e: e["c"]), ", ").alias("codes"),
        F.array_join("_cats", ",").alias("categories"),
        F.array_join(F.transform("_e", lambda e: e["d"]), "; ").alias("descriptions"),
        money("_local", 0).alias("total_local"),
    )


def reservation_extras_rollup(reservation_charges: DataFrame) -> DataFrame:
    """Per reservation: codes, categories and local total over every line.

    Unlike the contract rollup this reads every revision, as the source
    mart does, so a corrected reservation counts its lines more than once.
    """
    code = F.col("chrs_chco")
    entry = F.when(code.isNotNull(), F.struct(
        F.col("chrs_pos").alias("p"), F.col("chrs_konr").alias("k"), code.alias("c")))
    cat = F.coalesce(category_of(code), F.lit("OTROS"))
    agg = reservation_charges.groupBy("chrs_resn").agg(
        F.array_sort(F.collect_list(entry)).alias("_e"),
        F.array_sort(F.collect_set(cat)).alias("_cats"),
        F.sum("chrs_value_local").alias("_local"))
    return agg.select(
        F.col("chrs_resn").alias("rsrv_resn"),
        F.array_join(F.transform("_e", lambda e: e["c"]), ", ").alias("codes"),
        F.array_join("_cats", ",").alias("categories"),
        money("_local", 0).alias("total_local"),
    )


def prepaid_split(contract_lines: DataFrame, reservation_lines: DataFrame,
                  rentals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each current contract line into prepaid and counter parts.

    The prepaid part is the whole reserved amount of the same side and
    code in the contract's reservation (its current revision), whether or
    not the reservation was flagged prepaid; counter = line - prepaid and
    may be negative. ``in_reservation`` tells whether the reservation holds
    the code on any side; it is NULL for walk-ins and unknown contracts.

    The reserved amounts are brought to their contract first, as one map
    from code and side (a handful of entries), so the many contract lines
    are shuffled only once. ``keep`` names further columns of the lines or
    rentals to return.
    """
    amounts_of = (reservation_lines.where(F.col("chrs_chco").isNotNull())
                  .groupBy("chrs_resn", "chrs_chco", "chrs_inty")
                  .agg(F.sum("chrs_value_rental").alias("_pr"), F.sum("chrs_value_local").alias("_pl")))
    reserved = amounts_of.groupBy("chrs_resn").agg(F.map_from_entries(F.collect_list(
        F.struct(F.struct(F.col("chrs_chco").alias("code"), F.col("chrs_inty").alias("side")), F.struct("_pr", "_pl")))).alias("_reserved"))
    contracts = rentals.select(F.col("rntl_mvnr").alias("_contract_key"), F.when(F.col("rsrv_resn") > 0, F.col("rsrv_resn")).alias("_resn"),
                               *[c for c in keep if c not in contract_lines.columns])
    contracts = left_join_spreading_nulls(contracts, reserved, ["_resn"], ["chrs_resn"], ["_contract_key"]).drop("chrs_resn")
    joined = contract_lines.join(contracts, contract_lines["chra_mvnr"] == contracts["_contract_key"], "left")
    code = F.col("chra_chco")
    amounts = F.try_element_at(F.col("_reserved"), F.struct(code.alias("code"), F.col("chra_inty").alias("side")))
    holds_code = F.coalesce(F.exists(F.map_keys("_reserved"), lambda k: k["code"] == code), F.lit(False))
    prepaid_rental = F.coalesce(amounts["_pr"], F.lit(0)).cast("decimal(18,2)")
    prepaid_local = F.coalesce(amounts["_pl"], F.lit(0)).cast("decimal(18,5)")
    in_res = F.when(F.col("_resn").isNotNull(), holds_code)
    return joined.select(
        "chra_mvnr",
        F.col("_resn").alias("rsrv_resn"),
        "chra_konr", "chra_inty", "chra_pos", "chra_mser", "chra_unit_num", "chra_chco",
        "rntl_rental_currency_code",
        "chra_value_rental",
        prepaid_rental.alias("prepaid_rental"),
        (F.col("chra_value_rental") - prepaid_rental).cast("decimal(18,2)").alias("counter_rental"),
        "chra_value_local",
        prepaid_local.alias("prepaid_local"),
        (F.col("chra_value_local") - prepaid_local).cast("decimal(18,5)").alias("counter_local"),
        in_res.alias("in_reservation"),
        *keep,
    )


def charge_tax(contract_lines: DataFrame, rentals: DataFrame,
               default_pct: int = DEFAULT_TAX_PCT) -> DataFrame:
    """Add tax at the rental's percentage (default 19) to each current line."""
    pct = rentals.select(F.col("rntl_mvnr").alias("chra_mvnr"), "rntl_tax_percentage_m")
    j = contract_lines.join(pct, "chra_mvnr", "left")
    p = F.coalesce(F.col("rntl_tax_percentage_m"), F.lit(default_pct).cast("decimal(5,2)"))
    factor = F.lit(1) + p * F.lit(0.01).cast("decimal(3,2)")
    rental = money(F.col("chra_value_rental") * factor)
    return j.select(
        "chra_mvnr", "chra_inty", "chra_pos", "chra_mser",
        p.cast("decimal(5,2)").alias("tax_pct"),
        money(F.col("chra_value_local") * factor, 0).alias("value_with_tax_local"),
        rental.alias("value_with_tax_rental"),
        usd_only(rental, "rntl_rental_currency_code").alias("value_with_tax_usd"),
    )


def _enriched(lines: DataFrame, ledger: dict, tag: str) -> DataFrame:
    code = F.col(ledger["code"])
    rental = money(ledger["value_rental"])
    return lines.select(
        F.lit(tag).alias("ledger"),
        F.col(ledger["doc"]).alias("doc"),
        F.col(ledger["side"]).alias("side"),
        F.col(ledger["pos"]).alias("pos"),
        F.col(ledger["rev"]).alias("revision"),
        code.alias("code"),
        category_of(code).alias("category"),
        money(ledger["value_local"], 0).alias("value_local"),
        rental.alias("value_rental"),
        usd_only(rental, ledger["currency"]).alias("value_usd"),
    )


def enrich_contract_lines(contract_lines: DataFrame) -> DataFrame:
    return _enriched(contract_lines, CONTRACT_LEDGER, "CONTRACT")


def charges_enriched(contract_lines: DataFrame, reservation_lines: DataFrame) -> DataFrame:
    """Current lines of both ledgers with decoded type and rounded amounts."""
    return enrich_contract_lines(contract_lines).unionByName(
        _enriched(reservation_lines, RESERVATION_LEDGER, "RESERVATION"))


def charge_key_health(rental_charges: DataFrame, rentals: DataFrame) -> DataFrame:
    """One row of revision-key anomalies in the contract ledger.

    Exact repeats are counted as rows minus distinct rows; orphan lines are
    those whose contract is not in rentals (an anti join, so nothing about
    the contract set is collected).
    """
    cols = rental_charges.columns
    totals = rental_charges.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("chra_konr").isNull()).alias("null_revision"),
        F.count_if(F.col("chra_inty").isNull()).alias("null_side"),
        F.count_if(F.col("chra_pos").isNull()).alias("null_position"),
        F.count_distinct("chra_mvnr").alias("documents"))
    repeats = (rental_charges.groupBy(*cols).count()
               .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_rows")))
    known = rentals.select(F.col("rntl_mvnr").alias("chra_mvnr"))
    orphans = (rental_charges.select("chra_mvnr").join(known, "chra_mvnr", "left_anti")
               .agg(F.count(F.lit(1)).alias("orphan_lines")))
    return (merge_single_rows(totals, repeats, orphans)
            .select("lines", "null_revision", "null_side", "null_position",
                    F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
                    "orphan_lines", "documents"))


def charge_corrections(rental_charges: DataFrame) -> DataFrame:
    """What each revision of a contract's charge lines changed against the one before it.

    Lines without a revision, side or position don't count; repeated lines do. ``change_local``, ``added_codes`` and
    ``removed_codes`` are null for a contract's first revision. Lines are added up by revision first, so the window over a
    contract re-billed thousands of times sees a row for each revision, not its lines.
    """
    lines = rental_charges.where("chra_konr is not null and chra_inty is not null and chra_pos is not null")
    revisions = lines.groupBy("chra_mvnr", "chra_konr").agg(
        F.count("*").alias("lines"), F.sum(F.coalesce("chra_value_local", F.lit(0))).cast("decimal(28,5)").alias("total_local"),
        F.array_sort(F.collect_set("chra_chco")).alias("codes"))
    by_revision = Window.partitionBy("chra_mvnr").orderBy("chra_konr")
    before = F.lag("codes").over(by_revision)
    rows = revisions.select("*", F.lag("total_local").over(by_revision).alias("total_before"), before.alias("codes_before"),
                            F.lead("chra_konr").over(by_revision).isNull().alias("is_latest"))
    return rows.select("chra_mvnr", "chra_konr", "lines", "total_local", (F.col("total_local") - F.col("total_before")).cast("decimal(28,5)").alias("change_local"),
                       F.array_join(F.array_except("codes", "codes_before"), ", ").alias("added_codes"),
                       F.array_join(F.array_except("codes_before", "codes"), ", ").alias("removed_codes"), "is_latest")


def extras_baskets(contract_lines: DataFrame) -> DataFrame:
    """The distinct extra codes of each contract that has any."""
    extras = [code for code in KNOWN_CODES if code != BASE_RATE_CODE]
    return contract_lines.where(F.col("chra_chco").isin(extras)).groupBy("chra_mvnr").agg(F.array_sort(F.collect_set("chra_chco")).alias("codes"))


def extras_combinations(baskets: DataFrame, least_percent: int = 1, least: int = 10) -> DataFrame:
    """Sets of two or more extras that contracts often contain together, with their share of all baskets and their lift.

    A set counts if at least ``least_percent`` percent of the baskets, and at least ``least``, contain it. ``baskets`` is
    read several times, so pass a stored table.
    """
    total = baskets.count()
    # A little below the wanted share: rounding must not cost a set that just reaches it.
    model = FPGrowth(itemsCol="codes", minSupport=least_percent / 100 * (1 - 1e-9)).fit(baskets)
    sets = model.freqItemsets.where((100 * F.col("freq") >= least_percent * total) & (F.col("freq") >= least))
    share = lambda freq: F.col(freq) / F.lit(max(total, 1))
    single = F.broadcast(sets.where(F.size("items") == 1).select(F.col("items")[0].alias("code"), share("freq").alias("share")))
    several = sets.where(F.size("items") > 1).select(F.array_join(F.array_sort("items"), ", ").alias("codes"), F.size("items").alias("size"), "items", F.col("freq").alias("contracts"))
    expected = several.select("codes", F.explode("items").alias("code")).join(single, "code").groupBy("codes").agg(F.product("share").alias("expected"))
    return several.join(expected, "codes").select("codes", "size", "contracts", (100 * share("contracts")).alias("share_pct"),
                                                  (share("contracts") / F.col("expected")).alias("lift"))
