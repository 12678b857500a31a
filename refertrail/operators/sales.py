"""Billing lines by what they sell, who pays, and where the BI load shows them.

Each line counts once: listings of its product are reduced to flags of the product, and
lines to sums per key, before anything is joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes, days, money
from refertrail.operators import lab
from refertrail.params import DayWindow

_CENTS = "decimal(32,2)"


def _any(condition: F.Column) -> F.Column:
    return F.coalesce(F.max(condition), F.lit(False))


def product_flags(palkkiot: DataFrame) -> DataFrame:
    """(koodi, own, lab_invoice, lab_visit, imaging): whether some price group of the product counts as each."""
    group = F.col("tunnus")
    return palkkiot.groupBy("koodi").agg(
        _any(~group.isin(list(params.EXCLUDED_FROM_VISIT_VALUE))).alias("own"),
        _any(group.isin(list(params.LAB_GROUPS_INVOICE))).alias("lab_invoice"),
        _any(group.isin(list(params.LAB_GROUPS_VISIT))).alias("lab_visit"),
        _any(group.isin(list(params.IMAGING_GROUPS))).alias("imaging"))


def billing_lines(laskut: DataFrame, kaynnit: DataFrame, palkkiot: DataFrame, window: DayWindow) -> DataFrame:
    """Lines of both sources in the window: lahde, lkri (performing doctor), l_hlo, nro, ht, pvm, gross, net, own, lab, imaging.

    ``gross`` is the list value: by hours or quantity for invoice lines, with the sign of what was billed. Covid tests are lab tests whatever their price group.
    """
    def of(df: DataFrame, name: str, doctor: str, gross: F.Column, lab_flag: str) -> DataFrame:
        covid = F.coalesce(F.col("koodi").isin(list(params.COVID_BILLING_CODES)), F.lit(False))
        flag = lambda c: F.coalesce(F.col(c), F.lit(False))
        return df.where(F.col("pvm").between(window.min_day, window.upper)).join(product_flags(palkkiot), "koodi", "left").select(
            F.lit(name).alias("lahde"), F.col(doctor).alias("lkri"), "l_hlo", "nro", "ht", "pvm", gross.cast("decimal(12,2)").alias("gross"),
            F.col("m_mk").alias("net"), flag("own").alias("own"), (covid | flag(lab_flag)).alias("lab"), flag("imaging").alias("imaging"))

    value = F.abs(money.line_value("aika", "lkm", "hinta"))
    return of(laskut, "laskut", "lkri", F.when(F.col("m_mk") < 0, -value).otherwise(value), "lab_invoice").unionByName(
        of(kaynnit, "kaynnit", "hlo", F.col("mk"), "lab_visit"))


def gross_and_net_sales(lines: DataFrame, maksut: DataFrame) -> DataFrame:
    """Yearly sales at list price and as billed, for lab, imaging and other products and each class of payer.

    An invoice with payers of several classes is ``useita``. Lines without one of the two values are only counted, as ``incomplete``.
    """
    kind = F.when(F.col("lab"), "lab").when(F.col("imaging"), "imaging").otherwise("other")
    known = F.col("gross").isNotNull() & F.col("net").isNotNull()
    per_invoice = lines.groupBy(days.year_of("pvm").alias("vuosi"), kind.alias("kind"), "nro").agg(
        F.count_if(known).alias("lines"), F.sum(F.when(known, F.col("gross"))).alias("gross"), F.sum(F.when(known, F.col("net"))).alias("net"),
        F.count_if(~known).alias("incomplete"))
    payer = codes.payer_class("tns")
    payers = maksut.groupBy("nro").agg(F.min(payer).alias("first"), F.max(payer).alias("last")).select(
        "nro", F.when(F.col("first") == F.col("last"), F.col("first")).otherwise("useita").alias("maksaja"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(_CENTS).alias(c)
    return (
        per_invoice.join(payers, "nro", "left")
        .groupBy("vuosi", "kind", F.coalesce("maksaja", F.lit("tuntematon")).alias("maksaja"))
        .agg(F.sum("lines").alias("lines"), total("gross"), total("net"), F.sum("incomplete").alias("incomplete"))
        .withColumn("reduction", F.when(F.col("gross") != 0, (F.col("gross") - F.col("net")).cast("double") / F.col("gross").cast("double")))
    )


def bi_load_coverage(lines: DataFrame, aika: DataFrame) -> DataFrame:
    """Which billed euros the BI rollups show as visit, lab or imaging value, which they lose and which they show more than once.

    A line shows as a visit's own value with a visit of its performing doctor, and as a referral's value with one of its referrer, on the same day.
    """
    referrer = lambda excluded: F.coalesce(codes.not_in_trimmed("l_hlo", excluded) & ~codes.is_blank("ht"), F.lit(False))
    summed = lines.select(
        "lahde", "lkri", "l_hlo", "ht", "pvm", "own", (F.col("lab") & referrer(params.EXCLUDED_LAB_REFERRERS)).alias("lab"),
        (F.col("imaging") & referrer(params.EXCLUDED_IMAGING_REFERRERS)).alias("imaging"), "net",
    ).groupBy("lahde", "lkri", "l_hlo", "ht", "pvm", "own", "lab", "imaging").agg(F.count(F.lit(1)).alias("lines"), F.sum("net").alias("euros"))
    seen = aika.where(codes.real_patient("ht")).select("ht", "pvm", "lkri").distinct()
    visited = lambda doctor, name: seen.select("ht", "pvm", F.col("lkri").alias(doctor), F.lit(True).alias(name))
    shown = lambda flag, name: (F.col(flag) & F.coalesce(name, F.lit(False))).alias(f"as_{flag}" if flag != "own" else "as_visit")
    return (
        summed.join(visited("lkri", "performed"), ["ht", "pvm", "lkri"], "left").join(visited("l_hlo", "referred"), ["ht", "pvm", "l_hlo"], "left")
        .groupBy("lahde", days.year_of("pvm").alias("vuosi"), shown("own", "performed"), shown("lab", "referred"), shown("imaging", "referred"))
        .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("euros"), F.lit(0)).cast(_CENTS).alias("euros"))
    )


def unused_referral_potential(tulos: DataFrame, laskut: DataFrame, kaynnit: DataFrame) -> DataFrame:
    """What lab tests that were ordered but never taken would have brought in, at the year's average net price of the same test."""
    norm = codes.normal_form
    tests = lab.without_measurements(tulos.where("tns is not null"), lab.non_billable_codes(tulos))
    missed = (
        tests.groupBy("ptr", norm("tns").alias("tns_norm"))
        .agg(F.min("l_pvm").alias("ordered"), _any(F.col("lahete") == "L").alias("missed"), _any(F.col("lahete").isin("V", "N")).alias("taken"))
        .where("missed and not taken")
        .groupBy(days.year_of("ordered").alias("vuosi"), "tns_norm").agg(F.count(F.lit(1)).alias("missed"))
    )
    sold = laskut.select("koodi", "pvm", "lkm", "m_mk").unionByName(kaynnit.select("koodi", "pvm", F.lit(1).cast("decimal(10,2)").alias("lkm"), "m_mk"))
    prices = (
        sold.where("m_mk is not null and koodi is not null")
        .groupBy(days.year_of("pvm").alias("vuosi"), norm("koodi").alias("tns_norm")).agg(F.sum("m_mk").alias("euros"), F.sum("lkm").alias("units"))
        # Quantities have two decimals, so hundredths of units are whole.
        .select("vuosi", "tns_norm", F.when(F.col("units") > 0, money.each(F.col("euros") * 100, F.col("units") * 100)).alias("price"))
    )
    return missed.join(prices, ["vuosi", "tns_norm"], "left").withColumn("missed_euros", (F.col("missed") * F.col("price")).cast("decimal(38,2)"))
