"""Visits, referrals and euros as a ledger: every entry belongs to one doctor, patient and day.

Sources are stacked as entries and summed, never joined to each other, so no
match can repeat or lose a euro. What was billed for a referral on a later day
is booked on the day that ordered it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes
from refertrail.operators import billing, imaging, lab
from refertrail.params import DayWindow

COUNTS = ("visits", "lab_referrals", "imaging_referrals")
EUROS = ("visit_euros", "lab_euros", "imaging_euros")
_OWNER = ("lkri", "ht", "pvm")
_MONEY = "decimal(38,4)"
#: Codes in place of a doctor: nobody, online booking, outside referrers.
NOT_A_DOCTOR = ("EILÄ", "WEB*", "EXT*", "*", "")


def _entries(df: DataFrame, **values: Column) -> DataFrame:
    """``df`` (lkri, ht, pvm, ...) as entries with the given values and 0 elsewhere."""
    return df.select(*_OWNER, *[values.get(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
                     *[F.coalesce(values.get(c, F.lit(0)), F.lit(0)).cast(_MONEY).alias(c) for c in EUROS])


def _distinct_ids(df: DataFrame, doctor: str, day: str, number: str, window: DayWindow) -> DataFrame:
    inside = (F.col(day) >= window.min_day) & (F.col(day) <= window.upper)
    return df.where(inside).select(F.col(doctor).alias("lkri"), "ht", F.col(day).alias("pvm"), number).distinct()


def _on_ordering_day(referrals: DataFrame, kind: str, ordered: str) -> DataFrame:
    """Used referrals with the euros of each billing day once, on the latest day that ordered them, or the billing day if none is known."""
    return referrals.groupBy(*_OWNER, kind).agg(F.max("summa").alias("summa"), F.max(ordered).alias("ordered")).select(
        "lkri", "ht", F.coalesce("ordered", "pvm").alias("pvm"), "summa")


def visit_referral_value(
    aika: DataFrame, laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, tulos: DataFrame,
    lausunto: DataFrame, rad: DataFrame, window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """Visits, referrals made, and euros of visits, lab and imaging per doctor, patient and day.

    There is a row for every doctor, patient and day with any entry, also one of 0 euros. Entries
    without a real patient or doctor are left out.
    """
    visit_value = billing.visit_value_excl_lab_imaging(laskut, kaynnit, palkkiot, window)
    ordered_tests = lab.without_measurements(tulos, lab.non_billable_codes(tulos))
    used_lab = lab.used_referrals(laskut, kaynnit, palkkiot, tulos, window)
    used_imaging = imaging.used_imaging_referrals(laskut, kaynnit, palkkiot, lausunto, rad, window)
    one = F.lit(1)
    entries = [
        _entries(_distinct_ids(aika, "lkri", "pvm", "ptr", window), visits=one),
        _entries(_distinct_ids(ordered_tests, "hlo", "l_pvm", "ptr", window), lab_referrals=one),
        _entries(_distinct_ids(lausunto, "lah_tri", "lah_pvm", "guid", window), imaging_referrals=one),
        _entries(visit_value, visit_euros=F.col("summa")),
        _entries(_on_ordering_day(used_lab, "tutkimus", "lablah_pvm"), lab_euros=F.col("summa")),
        _entries(_on_ordering_day(used_imaging, "tunnus", "kuvlah_pvm"), imaging_euros=F.col("summa")),
    ]
    return (
        reduce(DataFrame.unionByName, entries)
        .where(codes.known_patient("ht") & codes.not_in_trimmed("lkri", NOT_A_DOCTOR))
        .repartition(*_OWNER)  # few entries share an owner: summing them before the shuffle takes memory and saves nothing
        .groupBy(*_OWNER)
        .agg(*[F.sum(c).alias(c) for c in COUNTS], *[F.sum(c).cast(_MONEY).alias(c) for c in EUROS])
    )
