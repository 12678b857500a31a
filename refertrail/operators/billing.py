"""Billing totals from the two billing sources.

``laskut`` holds invoice lines and ``kaynnit`` visit billing rows. Totals are
grouped per source and then stacked with UNION ALL, so a patient-day billed in
both sources yields two rows; that is the documented behaviour of the visit
jobs, not an accident to repair here.

All groupings are plain ``groupBy().agg(sum)``: Spark combines partial sums on
the map side before the shuffle, so the hot walk-in patient key is reduced to
one row per (doctor, invoice, day) before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes, days, money
from refertrail.params import DayWindow


def _in_window(day: str, window: DayWindow):
    return (F.col(day) >= window.min_day) & (F.col(day) <= window.upper)


def visit_billing_totals(laskut: DataFrame, kaynnit: DataFrame, window: DayWindow = params.CHAT_WINDOW) -> DataFrame:
    """Net euros per performing doctor, invoice, patient and day, each source its own rows."""
    a = (
        laskut.where(_in_window("pvm", window))
        .groupBy("lkri", "nro", "ht", "pvm")
        .agg(F.sum("m_mk").alias("summa"))
    )
    b = (
        kaynnit.where(_in_window("pvm", window))
        .groupBy(F.col("hlo").alias("lkri"), "nro", "ht", "pvm")
        .agg(F.sum("m_mk").alias("summa"))
    )
    return a.unionByName(b)


def referral_billing_totals(laskut: DataFrame, kaynnit: DataFrame, window: DayWindow = params.CHAT_WINDOW) -> DataFrame:
    """Net euros per referring doctor, invoice, patient and day from both sources."""
    a = (
        laskut.where(_in_window("pvm", window))
        .groupBy(F.col("l_hlo").alias("lkri"), "nro", "ht", "pvm")
        .agg(F.sum("m_mk").alias("summa"))
    )
    b = (
        kaynnit.where(_in_window("pvm", window))
        .groupBy(F.col("l_hlo").alias("lkri"), "nro", "ht", "pvm")
        .agg(F.sum("m_mk").alias("summa"))
    )
    return a.unionByName(b)


def line_value_hours(laskut: DataFrame) -> DataFrame:
    """Every invoice line with its billed hours and euro value (hours or quantity times price)."""
    return laskut.select(
        "nro",
        "koodi",
        "lkm",
        "hinta",
        "aika",
        money.billed_hours("aika").alias("tunnit"),
        money.line_value("aika", "lkm", "hinta").alias("arvo"),
    )


def _priced(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Lines joined to every price-list row of their product code (repeats multiply)."""
    return lines.join(price_list.select("koodi", "tunnus"), on="koodi", how="inner")


def visit_value_excl_lab_imaging(
    laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, window: DayWindow = params.LOAD_WINDOW
) -> DataFrame:
    """A visit's own billed value, leaving out lab and imaging price groups.

    Time-billed invoice lines are valued by hours; lines in a NULL price group
    are left out as well, since they cannot be shown not to be lab or imaging.
    """
    keep = F.col("tunnus").isNotNull() & ~F.col("tunnus").isin(list(params.EXCLUDED_FROM_VISIT_VALUE))
    a = (
        _priced(laskut.where(_in_window("pvm", window)), palkkiot)
        .where(keep)
        .groupBy("lkri", "nro", "ht", "pvm")
        .agg(F.sum(money.line_value("aika", "lkm", "hinta")).alias("summa"))
    )
    b = (
        _priced(kaynnit.where(_in_window("pvm", window)), palkkiot)
        .where(keep)
        .groupBy(F.col("hlo").alias("lkri"), "nro", "ht", "pvm")
        .agg(F.sum("mk").alias("summa"))
    )
    return a.unionByName(b).select(
        "lkri", "nro", "ht", "pvm", days.visit_key("ht", "pvm").alias("kaynti"),
        F.col("summa").cast("decimal(18,2)").alias("summa"),
    )


def with_payers(values: DataFrame, payers: DataFrame) -> DataFrame:
    """Billed values with the payer of their invoice, a row for every payment.

    ``maksu`` numbers the payments, so that equal ones of an invoice stay apart when rows are de-duplicated.
    """
    number = F.row_number().over(Window.partitionBy("nro").orderBy("tns"))
    payments = payers.where(F.col("nro").isNotNull()).select("nro", F.col("tns").alias("maksaja"), number.alias("maksu"))
    return values.join(payments, "nro", "left")


def _referrer_ok(excluded: Sequence[str]):
    return F.col("l_hlo").isNotNull() & codes.not_in_trimmed("l_hlo", excluded)


def lab_lines(laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, window: DayWindow) -> DataFrame:
    """(ht, pvm, nro, koodi, lkm, m_mk): lines of both sources that bill a lab test other than a covid test.

    A code listed in several price groups counts once. Visit billing rows have no quantity and count as one.
    """
    def of_groups(lines: DataFrame, groups: Sequence[str]) -> DataFrame:
        listed = palkkiot.where(F.col("tunnus").isin(list(groups)) & ~F.col("koodi").isin(list(params.COVID_BILLING_CODES)))
        return lines.where(_in_window("pvm", window)).join(listed.select("koodi"), "koodi", "left_semi")

    columns = ("ht", "pvm", "nro", "koodi", "lkm", "m_mk")
    one = F.lit(1).cast("decimal(10,2)").alias("lkm")
    return of_groups(laskut, params.LAB_GROUPS_INVOICE).select(*columns).unionByName(
        of_groups(kaynnit, params.LAB_GROUPS_VISIT).select("ht", "pvm", "nro", "koodi", one, "m_mk"))


def referred_lab_billing(laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, min_day: int) -> DataFrame:
    """Lab billing per test kind, referrer, patient and day, in one pass over each source.

    Invoice lines are valued quantity x price, visit rows by their gross
    amount. ``tutkimus`` is 'Covid' for the covid product codes, whatever
    their price group (each price-list row of the code counts, and a code
    missing from the price list counts once), and 'Muu' for other codes in a
    lab price group (each matching price-list row counts). Other lines drop.
    """
    base_filter = _referrer_ok(params.EXCLUDED_LAB_REFERRERS) & ~codes.is_blank("ht") & (F.col("pvm") >= min_day)
    covid_codes = list(params.COVID_BILLING_CODES)
    prices = palkkiot.select("koodi", "tunnus")

    def kind(lab_groups):
        return (
            F.when(F.col("koodi").isin(covid_codes), F.lit("Covid"))
            .when(F.col("tunnus").isin(list(lab_groups)), F.lit("Muu"))
            .alias("tutkimus")
        )

    def by_kind(lines: DataFrame, lab_groups, value) -> DataFrame:
        return (
            lines.where(base_filter)
            .join(prices, on="koodi", how="left")
            .select(kind(lab_groups), F.col("l_hlo").alias("lkri"), "ht", "pvm", value.alias("value"))
            .where(F.col("tutkimus").isNotNull())
        )

    lines = by_kind(laskut, params.LAB_GROUPS_INVOICE, F.col("lkm") * F.col("hinta")).unionByName(
        by_kind(kaynnit, params.LAB_GROUPS_VISIT, F.col("mk"))
    )
    return lines.groupBy("tutkimus", "lkri", "ht", "pvm").agg(F.sum("value").alias("summa"))


def referred_imaging_billing(laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, min_day: int) -> DataFrame:
    """Imaging billing per referrer, patient, day and modality group."""
    base_filter = (
        _referrer_ok(params.EXCLUDED_IMAGING_REFERRERS) & ~codes.is_blank("ht") & (F.col("pvm") >= min_day)
    )
    groups = list(params.IMAGING_GROUPS)

    def studies(lines: DataFrame, value) -> DataFrame:
        return _priced(lines.where(base_filter), palkkiot).where(F.col("tunnus").isin(groups)).select(
            F.col("l_hlo").alias("lkri"), "ht", "pvm", "tunnus", value.alias("value"))

    lines = studies(laskut, F.col("lkm") * F.col("hinta")).unionByName(studies(kaynnit, F.col("mk")))
    return lines.groupBy("lkri", "ht", "pvm", "tunnus").agg(F.sum("value").alias("summa"))
