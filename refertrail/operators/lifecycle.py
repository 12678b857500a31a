"""Referrals from the visit that made them to result and bill, one row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes
from refertrail.operators import lab, sales
from refertrail.params import DayWindow

_OWNER = ("lkri", "ht")


def _one_row_each(rows: DataFrame, number: str, ordered: str, doctor: str, done: F.Column) -> DataFrame:
    """(number, ordered, lkri, ht, days): each referral as its smallest row says, with the days on which something was done."""
    first = F.min(F.struct(F.col(ordered).alias("ordered"), F.col(doctor).alias("lkri"), "ht"))
    return rows.groupBy(F.col(number).alias("number")).agg(first.alias("first"), F.array_sort(F.collect_set(done)).alias("days")).select("number", "first.*", "days")


def _with_euros(referrals: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds what the referrer's lines on the days of each referral bill. Lines that fit several referrals belong to the earliest."""
    owners = referrals.select("number", "ordered", *_OWNER, F.explode("days").alias("pvm")).groupBy(*_OWNER, "pvm").agg(
        F.min(F.struct("ordered", "number")).alias("owner"))
    billed = lines.groupBy(F.col("l_hlo").alias("lkri"), "ht", "pvm").agg(F.sum(F.coalesce("net", F.lit(0))).alias("euros"))
    euros = owners.join(billed, [*_OWNER, "pvm"]).groupBy(F.col("owner.number").alias("number")).agg(F.sum("euros").cast("decimal(32,2)").alias("euros"))
    return referrals.join(euros, "number", "left")


def referral_lifecycle(
    aika: DataFrame, laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, tulos: DataFrame, lausunto: DataFrame, rad: DataFrame,
    window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """(kind, id, lkri, ht, ordered, visit, done, euros) of every lab and imaging referral ordered in the window.

    ``visit`` is one of the same patient and doctor on the day of the order, or else the day before. Referrals without ``done`` are
    open, those with it but without ``euros`` unbilled.
    """
    lines = sales.billing_lines(laskut, kaynnit, palkkiot, DayWindow(window.min_day)).where(~codes.is_blank("ht"))
    tests = lab.without_measurements(tulos, lab.non_billable_codes(tulos))
    studies = lausunto.join(rad.where("kuv_pvm > 0").select("guid", "kuv_pvm"), "guid", "left")
    kinds = {
        "lab": (_one_row_each(tests, "ptr", "l_pvm", "hlo", F.when(F.col("lahete").isin("V", "N"), F.col("pvm"))),
                lines.where(F.col("lab") & codes.not_in_trimmed("l_hlo", params.EXCLUDED_LAB_REFERRERS))),
        "imaging": (_one_row_each(studies, "guid", "lah_pvm", "lah_tri", F.col("kuv_pvm")),
                    lines.where(F.col("imaging") & codes.not_in_trimmed("l_hlo", params.EXCLUDED_IMAGING_REFERRERS))),
    }
    kept = F.col("ordered").between(window.min_day, window.upper) & codes.known_patient("ht")
    parts = [_with_euros(referrals.where(kept), billed).select(
        F.lit(kind).alias("kind"), F.col("number").cast("string").alias("id"), *_OWNER, "ordered", F.get("days", F.lit(0)).alias("done"), "euros")
        for kind, (referrals, billed) in kinds.items()]
    later = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    visits = aika.select("ptr", *_OWNER, "pvm", later).groupBy(*_OWNER, (F.col("pvm") + F.col("later")).alias("ordered")).agg(
        F.min(F.struct("later", "ptr")).alias("visit"))
    return parts[0].union(parts[1]).join(visits, [*_OWNER, "ordered"], "left").select(
        "kind", "id", *_OWNER, "ordered", F.col("visit.ptr").alias("visit"), "done", "euros")
