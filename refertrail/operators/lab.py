"""Lab referral stages.

A lab referral (``tulos.ptr``) has one result row per component test.
``lahete`` says whether it was used: V used, N grouped with used, L unused.
Used referrals are found from lab billing and given the referral day of a
matching result; unused ones come from the result rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes, days
from refertrail.operators import billing
from refertrail.params import DayWindow

LAB_REFERRAL_COLUMNS = ("lkri", "ht", "lablah_pvm", "lab_kaynti", "summa", "lahete", "tutkimus")
_MONEY = "decimal(38,4)"


def non_billable_codes(tulos: DataFrame) -> DataFrame:
    """Normal-form test codes that are measurements, not billable tests.

    A code is excluded everywhere once any of its rows names a listed code or
    a measurement group, whatever group its other rows carry.
    """
    tns_norm = codes.normal_form("tns")
    ryhma_norm = codes.normal_form("ryhma")
    hit = tns_norm.isin(list(params.NON_BILLABLE_TEST_CODES)) | ryhma_norm.isin(list(params.NON_BILLABLE_TEST_GROUPS))
    return tulos.where(F.col("tns").isNotNull() & F.coalesce(hit, F.lit(False))).select(
        tns_norm.alias("tns_norm")
    ).distinct()


def billable_results(tulos: DataFrame, window: DayWindow = params.CHAT_WINDOW,
                     excluded: DataFrame | None = None) -> DataFrame:
    """Result rows in the window that are neither measurements nor covid tests.

    NULL codes are kept (they cannot be shown to be measurements); NULL groups
    are dropped by the covid test. Repeated rows are kept. ``excluded`` is the
    measurement code set (column ``tns_norm``) when it is kept elsewhere;
    by default it is derived from all of ``tulos``.
    """
    if excluded is None:
        excluded = non_billable_codes(tulos)
    rows = tulos.where(
        (F.col("pvm") >= window.min_day) & (F.col("pvm") <= window.upper) & ~F.col("ryhma").ilike("%covid%")
    )
    return without_measurements(rows, excluded)


def without_measurements(results: DataFrame, excluded: DataFrame) -> DataFrame:
    """Result rows whose code is not in ``excluded`` (``tns_norm``); rows without a code stay."""
    return (
        results.withColumn("_tns_norm", codes.normal_form("tns"))
        .join(excluded, F.col("_tns_norm") == excluded.tns_norm, "left_anti")
        .select(*results.columns)
    )


def lab_referrals_priced(
    results: DataFrame, referral_totals: DataFrame, doctors: DataFrame, distinct: bool = True,
) -> DataFrame:
    """Distinct referrals of eligible doctors with every same-day referral billing total of the patient.

    ``distinct=False`` keeps one row per component test, as the older variant did.
    """
    bill = referral_totals.select("ht", "pvm", "summa", "nro")
    out = (
        results.join(bill, on=["ht", "pvm"], how="left")
        .join(doctors.select("hlo"), on="hlo", how="inner")
        .select(F.col("hlo").alias("lkri"), "ht", "pvm", "summa", "nro", "lahete", F.col("ptr").alias("labr_id"))
    )
    return out.distinct() if distinct else out


def non_covid_results(tulos: DataFrame, window: DayWindow = params.CHAT_WINDOW) -> DataFrame:
    """Result rows in the window whose group is not a covid group (measurements kept)."""
    return tulos.where(
        (F.col("pvm") >= window.min_day) & (F.col("pvm") <= window.upper) & ~F.col("ryhma").ilike("%covid%")
    )


def _referral_days(tulos: DataFrame, window: DayWindow) -> DataFrame:
    """Distinct (test kind, doctor, patient, result day, referral day) of used results.

    The kind is 'Covid' for the covid result codes and 'Muu' otherwise; a NULL
    code has no kind and drops.
    """
    in_list = codes.in_trimmed("tns", params.COVID_RESULT_CODES)
    kind = F.when(in_list, F.lit("Covid")).when(~in_list, F.lit("Muu"))
    return (
        tulos.where(
            F.col("hlo").isNotNull()
            & codes.not_in_trimmed("hlo", params.EXCLUDED_RESULT_REFERRERS)
            & F.col("lahete").isin("V", "N")
            & (F.col("l_pvm") >= window.min_day)
            & (F.col("pvm") <= window.upper)
        )
        .select(kind.alias("tutkimus"), F.col("hlo").alias("lkri"), "ht", "pvm", F.col("l_pvm").alias("lablah_pvm"))
        .where(F.col("tutkimus").isNotNull())
        .distinct()
    )


def used_referrals(
    laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, tulos: DataFrame,
    window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """Billed lab referrals of both kinds (covid and other) per referrer, patient, billing day and referral day.

    Billing and referral days are each computed in one pass with the kind as
    a key, so the sources are scanned once for both kinds. A billing group
    takes every referral day of its kind, doctor, patient and day. Both sides
    are distinct, so their pairs need no grouping.
    """
    bill = billing.referred_lab_billing(laskut, kaynnit, palkkiot, window.min_day)
    ref_days = _referral_days(tulos, window)
    return (
        bill.join(ref_days, on=["tutkimus", "ht", "lkri", "pvm"], how="left")
        .select(
            "lkri", "ht", "pvm",
            days.visit_key("ht", "pvm").alias("lab_kaynti"),
            F.col("summa").cast(_MONEY).alias("summa"), "lablah_pvm",
            F.lit("V").alias("lahete"),
            "tutkimus",
        )
    )


def used_lab_referrals(
    laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, tulos: DataFrame,
    window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """Billed non-covid lab referrals per referrer, patient, billing day and referral day."""
    return used_referrals(laskut, kaynnit, palkkiot, tulos, window).where(F.col("tutkimus") == "Muu")


def used_covid_referrals(
    laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, tulos: DataFrame,
    window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """Billed covid-test referrals per referrer, patient, billing day and referral day."""
    return used_referrals(laskut, kaynnit, palkkiot, tulos, window).where(F.col("tutkimus") == "Covid")


def unused_lab_referrals(tulos: DataFrame, window: DayWindow = params.LOAD_WINDOW) -> DataFrame:
    """Distinct unused referrals per referrer, patient and referral day, classed covid or other."""
    return (
        tulos.where(
            F.col("hlo").isNotNull()
            & codes.not_in_trimmed("hlo", params.EXCLUDED_LAB_REFERRERS)
            & (F.col("lahete") == "L")
            & (F.col("l_pvm") >= window.min_day)
            & (F.col("pvm") <= window.upper)
        )
        .select(
            F.col("hlo").alias("lkri"),
            "ht",
            F.lit(None).cast("int").alias("pvm"),
            F.lit(None).cast("string").alias("lab_kaynti"),
            F.lit(None).cast(_MONEY).alias("summa"),
            F.col("l_pvm").alias("lablah_pvm"),
            "lahete",
            codes.covid_result_class("tns").alias("tutkimus"),
        )
        .distinct()
    )


def lab_referrals(
    laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, tulos: DataFrame,
    window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """All lab referrals, used and unused (covid included), with euros where billed."""
    used = used_referrals(laskut, kaynnit, palkkiot, tulos, window).select(*LAB_REFERRAL_COLUMNS)
    return used.unionByName(unused_lab_referrals(tulos, window).select(*LAB_REFERRAL_COLUMNS))


def unused_keyed_referrals(referrals: DataFrame) -> DataFrame:
    """Referrals not used (lahete present and not V), keyed 'patient | referral day'."""
    return referrals.where(F.col("lahete") != "V").withColumn(
        "kaynti", days.visit_key("ht", "lablah_pvm")
    )
