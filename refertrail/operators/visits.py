"""Visit stages: chat visits with billing, and visits with value and diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes, days
from refertrail.params import DayWindow


def _in_window(day: str, window: DayWindow):
    return (F.col(day) >= window.min_day) & (F.col(day) <= window.upper)


def chat_visits_in_window(aika: DataFrame, window: DayWindow = params.CHAT_WINDOW) -> DataFrame:
    """Booked chat visits in the window (sentinel patients removed, blank ids kept)."""
    return aika.where(_in_window("pvm", window) & codes.real_patient("ht") & codes.chat_visit_type("laji"))


def billed_chat_visits(
    aika: DataFrame,
    billing_totals: DataFrame,
    doctors: DataFrame,
    window: DayWindow = params.CHAT_WINDOW,
) -> DataFrame:
    """Chat visits by eligible doctors with every same-day billing total of the patient.

    The billing doctor is not compared, so a visit picks up all of the
    patient's invoices that day. Sentinel patients are dropped from the billing
    side too: they cannot match a visit, and they are the hottest join keys.
    """
    visits = chat_visits_in_window(aika, window).select("ptr", "lkri", "ht", "pvm", "etns", "laji")
    bill = billing_totals.where(codes.real_patient("ht")).select("ht", "pvm", "summa", "nro")
    return (
        visits.join(bill, on=["ht", "pvm"], how="left")
        .join(doctors.select(F.col("hlo").alias("lkri")), on="lkri", how="inner")
        .select("ptr", "lkri", "ht", "pvm", "etns", "summa", "nro", "laji")
    )


def visits_with_diagnosis(
    aika: DataFrame,
    visit_value: DataFrame,
    diagnoses: DataFrame,
    window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """Visits with their own billed value (same patient, day, doctor) and diagnosis group.

    Columns ``maksaja`` and ``maksu`` of the billed values, if there, stay. Only billed visits get diagnoses. Both joins have the visit's own keys, so the
    visits are shuffled once and unbilled ones don't gather on a NULL key. Rows multiply by billing rows and by diagnosis rows.
    """
    visits = aika.where(_in_window("pvm", window) & codes.real_patient("ht")).select(
        "ptr", "lkri", "ht", "pvm", "etns", "laji"
    )
    payer = [c for c in ("maksaja", "maksu") if c in visit_value.columns]
    value = visit_value.select(
        F.col("lkri").alias("s_lkri"), F.col("ht").alias("s_ht"), F.col("pvm").alias("s_pvm"), "summa", "nro", *payer
    )
    dg = diagnoses.where(_in_window("pvm_xxx", window)).select(
        F.col("ht").alias("d_ht"),
        F.col("pvm_xxx").alias("d_pvm"),
        F.col("hlo_xxx").alias("d_lkri"),
        F.substring("dg_koodi", 1, 5).alias("dg_ryhma"),
    )
    joined = visits.join(
        value,
        (visits.ht == value.s_ht) & (visits.pvm == value.s_pvm) & (visits.lkri == value.s_lkri),
        "left",
    ).join(
        dg,
        (visits.ht == dg.d_ht) & (visits.pvm == dg.d_pvm) & (visits.lkri == dg.d_lkri) & F.col("s_ht").isNotNull(),
        "left",
    )
    return joined.select(
        "ptr", "lkri", "ht", "pvm", "etns", "summa", "nro", "laji", "dg_ryhma",
        days.visit_key("ht", "pvm").alias("kaynti"), *payer,
    )
