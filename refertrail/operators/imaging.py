"""Imaging referral stages.

A report (``lausunto``) has 1-3 studies (``rad_tutkimus``); a study with
``kuv_pvm = 0`` was not performed. Used referrals come from imaging billing
matched to performed studies; unused ones are reports with an unperformed
study and no performed study of the same modality group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes, days
from refertrail.operators import billing
from refertrail.params import DayWindow

IMAGING_REFERRAL_COLUMNS = ("lkri", "ht", "pvm", "kuv_kaynti", "tunnus", "summa", "kuvlah_pvm", "lahete")
_MONEY = "decimal(38,4)"

REPORT_DAY = "report"  # upper bound on the report's own day (lausunto.pvm)
STUDY_DAY = "study"  # upper bound on the joined study's day (kuv_pvm)


def _reports(lausunto: DataFrame, window: DayWindow) -> DataFrame:
    return lausunto.where(
        codes.not_in_trimmed("lah_tri", params.EXCLUDED_REPORT_REFERRERS)
        & ~codes.is_blank("ht")
        & (F.col("lah_pvm") >= window.min_day)
    ).select("guid", "lah_tri", "ht", "lah_pvm", F.col("pvm").alias("report_pvm"))


def _studies_of_reports(
    lausunto: DataFrame, rad: DataFrame, palkkiot: DataFrame, window: DayWindow, day_owner: str
) -> DataFrame:
    """Reports with their studies and their modality group.

    A report without an unperformed study has one more row, whose study is NULL.
    """
    if day_owner not in (REPORT_DAY, STUDY_DAY):
        raise ValueError(f"day_owner must be {REPORT_DAY!r} or {STUDY_DAY!r}")
    # A report has few studies, so they fit in an array.
    studies = rad.where(F.col("guid").isNotNull() & (F.col("kuv_pvm") >= 0)).groupBy("guid").agg(
        F.collect_list(F.struct(F.col("koodi").alias("s_koodi"), "kuv_pvm")).alias("studies"),
        F.min("kuv_pvm").alias("first_day"),
    )
    no_study = F.array(F.struct(F.lit(None).cast("string").alias("s_koodi"), F.lit(None).cast("int").alias("kuv_pvm")))
    joined = (
        _reports(lausunto, window).join(studies, on="guid", how="left")
        .withColumn("study", F.explode(
            F.when(F.col("first_day") == 0, F.col("studies"))
            .when(F.col("first_day") > 0, F.concat("studies", no_study))
            .otherwise(no_study)
        ))
        .select("lah_tri", "ht", "lah_pvm", "report_pvm", "study.*")
    )
    bound = F.col("report_pvm") if day_owner == REPORT_DAY else F.col("kuv_pvm")
    joined = joined.where(bound <= window.upper)
    price = palkkiot.select(F.col("koodi").alias("s_koodi"), "tunnus")
    return joined.join(price, on="s_koodi", how="left")


def used_imaging_referrals(
    laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, lausunto: DataFrame, rad: DataFrame,
    window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """Billed imaging per referrer, patient, billing day and modality, with the referral day of a performed study."""
    bill = billing.referred_imaging_billing(laskut, kaynnit, palkkiot, window.min_day)
    performed = (
        _studies_of_reports(lausunto, rad, palkkiot, window, REPORT_DAY)
        .where(F.col("kuv_pvm") > 0)
        .select(
            F.col("lah_tri").alias("lkri"), F.col("lah_pvm").alias("kuvlah_pvm"), "ht", "tunnus",
            F.col("kuv_pvm").alias("pvm"),
        )
        .distinct()
    )
    return (
        bill.join(performed, on=["ht", "lkri", "pvm", "tunnus"], how="left")
        .select(
            "lkri", "ht", "pvm", days.visit_key("ht", "pvm").alias("kuv_kaynti"), "tunnus", F.col("summa").cast(_MONEY).alias("summa"),
            "kuvlah_pvm", F.lit("V").alias("lahete"),
        )
    )


def unused_imaging_referrals(
    palkkiot: DataFrame, lausunto: DataFrame, rad: DataFrame,
    window: DayWindow = params.LOAD_WINDOW, day_owner: str = REPORT_DAY,
) -> DataFrame:
    """Referrals with an unperformed study and no performed study of the same group, keyed on referral day.

    With the report day as bound, a report whose studies were all performed
    survives with a NULL group (a NULL group never equals a performed one).
    With the study day as bound, reports without an unperformed study drop.
    """
    performed = F.coalesce(F.col("kuv_pvm") > 0, F.lit(False))
    grouped = (
        _studies_of_reports(lausunto, rad, palkkiot, window, day_owner)
        .groupBy("ht", "lah_tri", "lah_pvm", "tunnus")
        .agg(F.bool_or(performed).alias("some_performed"), F.bool_and(performed).alias("all_performed"))
    )
    unused = ~F.col("some_performed") | (F.col("tunnus").isNull() & ~F.col("all_performed"))
    return grouped.where(unused).select(
        F.col("lah_tri").alias("lkri"),
        "ht",
        F.lit(None).cast("int").alias("pvm"),
        days.visit_key("ht", "lah_pvm").alias("kuv_kaynti"),
        "tunnus",
        F.lit(None).cast(_MONEY).alias("summa"),
        F.col("lah_pvm").alias("kuvlah_pvm"),
        F.lit("L").alias("lahete"),
    )


def imaging_referrals(
    laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, lausunto: DataFrame, rad: DataFrame,
    window: DayWindow = params.LOAD_WINDOW, day_owner: str = REPORT_DAY,
) -> DataFrame:
    """Used and unused imaging referrals; used keyed by billing day, unused by referral day."""
    used = used_imaging_referrals(laskut, kaynnit, palkkiot, lausunto, rad, window)
    unused = unused_imaging_referrals(palkkiot, lausunto, rad, window, day_owner)
    return used.select(*IMAGING_REFERRAL_COLUMNS).unionByName(unused.select(*IMAGING_REFERRAL_COLUMNS))
