"""Doctor register and payer stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes
from refertrail.params import DayWindow


def eligible_doctors(register: DataFrame, patterns: Sequence[str] = params.ELIGIBLE_SPECIALTY_PATTERNS) -> DataFrame:
    """Register rows whose specialty matches a pattern; repeats are kept on purpose.

    A doctor with two qualifying rows appears twice and doubles every chat row
    joined to it, as the analysis has always counted.
    """
    return register.where(codes.matches_any("erikoisala", patterns)).select("hlo", "erikoisala")


def doctors_with_two_specialties(register: DataFrame) -> DataFrame:
    """Doctors with two or more qualifying register rows, i.e. those that double chat rows."""
    return (
        eligible_doctors(register)
        .groupBy("hlo")
        .agg(F.count(F.lit(1)).alias("matches"), F.count_distinct("erikoisala").alias("distinct_specialties"))
        .where(F.col("matches") >= 2)
    )


def payers_in_window(maksut: DataFrame, window: DayWindow = params.LOAD_WINDOW) -> DataFrame:
    """Payment rows in the window: invoice number and payer code, repeats kept."""
    return maksut.where((F.col("pvm") >= window.min_day) & (F.col("pvm") <= window.upper)).select("nro", "tns")


def payer_class(maksut: DataFrame) -> DataFrame:
    """Every payment row with its payer class."""
    return maksut.select("nro", "tns", codes.payer_class("tns").alias("maksaja"))
