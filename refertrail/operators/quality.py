"""Data-quality views of the sources: what the jobs drop, double or keep silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes, days
from refertrail.operators import lab


def billing_source_overlap(laskut: DataFrame, kaynnit: DataFrame) -> DataFrame:
    """Patient-days billed in both sources (the visit jobs count these twice)."""
    a = (
        laskut.where(codes.known_patient("ht"))
        .groupBy("ht", "pvm")
        .agg(F.sum("m_mk").alias("laskut_euros"), F.count_distinct("nro").alias("laskut_invoices"))
    )
    b = (
        kaynnit.where(codes.known_patient("ht"))
        .groupBy("ht", "pvm")
        .agg(F.sum("m_mk").alias("kaynnit_euros"), F.count_distinct("nro").alias("kaynnit_invoices"))
    )
    return a.join(b, on=["ht", "pvm"], how="inner").select(
        "ht", "pvm", "laskut_euros", "kaynnit_euros", "laskut_invoices", "kaynnit_invoices"
    )


def repeated_billing_lines(laskut: DataFrame, kaynnit: DataFrame) -> DataFrame:
    """Billing lines present more than once identically, with the euros of the surplus copies.

    Grouping on every column treats NULLs as equal, so NULL-bearing copies
    group together as well.
    """
    def one(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("kerrat"))
            .where(F.col("kerrat") >= 2)
            .select(
                F.lit(name).alias("lahde"), "nro", "ht", "pvm", "koodi", "kerrat",
                ((F.col("kerrat") - 1) * F.col("m_mk")).cast("decimal(22,2)").alias("ylimaara"),
            )
        )

    return one(laskut, "laskut").unionByName(one(kaynnit, "kaynnit"))


_EXCLUDED_REFERRERS = ("EILÄ", "", "WEB*", "*", "EXT*")


def source_quality_profile(aika: DataFrame, laskut: DataFrame, kaynnit: DataFrame, tulos: DataFrame,
                           lausunto: DataFrame) -> DataFrame:
    """Per table: rows, sentinel and blank patients, NULL and excluded referrers, NBSP-padded codes."""
    def one(df: DataFrame, name: str, referrer: str | None, padded: bool) -> DataFrame:
        sentinel = F.count_if(F.col("ht").isin(list(params.SENTINEL_PATIENTS)))
        blank = F.count_if(codes.is_blank("ht"))
        if referrer is None:
            null_ref = F.lit(None).cast("bigint")
            excl = F.lit(None).cast("bigint")
        else:
            null_ref = F.count_if(F.col(referrer).isNull())
            excl = F.count_if(codes.in_trimmed(referrer, _EXCLUDED_REFERRERS))
        pad = F.count_if(F.col("tns").contains("\u00a0")) if padded else F.lit(None).cast("bigint")
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            sentinel.alias("sentinel_ht"),
            blank.alias("blank_ht"),
            null_ref.alias("null_referrer"),
            excl.alias("excluded_referrer"),
            pad.alias("padded_code"),
        )

    parts = [
        one(aika, "aika", None, False),
        one(laskut, "laskut", "l_hlo", False),
        one(kaynnit, "kaynnit", "l_hlo", False),
        one(tulos, "tulos", "hlo", True),
        one(lausunto, "lausunto", "lah_tri", False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_list_conflicts(palkkiot: DataFrame, laskut: DataFrame, kaynnit: DataFrame) -> DataFrame:
    """Product codes listed more than once in the price list, with the billing lines they multiply."""
    conflicts = (
        palkkiot.groupBy("koodi")
        .agg(F.count(F.lit(1)).alias("listings"), F.array_sort(F.collect_set("tunnus")).alias("group_set"))
        .where(F.col("listings") >= 2)
        # No non-NULL group at all gives NULL, as a string aggregate over no values does.
        .select(
            "koodi", "listings",
            F.when(F.size("group_set") > 0, F.array_join("group_set", ",")).alias("groups"),
        )
    )
    lines = (
        laskut.select("koodi").unionAll(kaynnit.select("koodi"))
        .groupBy("koodi")
        .agg(F.count(F.lit(1)).alias("billed_lines"))
    )
    return conflicts.join(lines, on="koodi", how="left").select(
        "koodi", "listings", "groups", F.coalesce(F.col("billed_lines"), F.lit(0)).alias("billed_lines")
    )


def visits_without_billing(aika: DataFrame, laskut: DataFrame, kaynnit: DataFrame) -> DataFrame:
    """Monthly booked visits and those with no billing by the same doctor on the same day."""
    visits = aika.where(codes.known_patient("ht")).select("ht", "pvm", "lkri", "laji")
    billed = (
        laskut.select("ht", "pvm", "lkri")
        .unionAll(kaynnit.select("ht", "pvm", F.col("hlo").alias("lkri")))
        .where(codes.known_patient("ht"))
        .distinct()
        .withColumn("_billed", F.lit(1))
    )
    return (
        visits.join(billed, on=["ht", "pvm", "lkri"], how="left")
        .groupBy(days.year_of("pvm").alias("vuosi"), days.month_of("pvm").alias("kuukausi"), "laji")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("_billed").isNull()).alias("unbilled"))
    )


def day_calendar(aika: DataFrame, laskut: DataFrame, kaynnit: DataFrame, tulos: DataFrame) -> DataFrame:
    """Calendar attributes of every day number used in visits, billing and results."""
    used = (
        aika.select("pvm")
        .unionAll(laskut.select("pvm"))
        .unionAll(kaynnit.select("pvm"))
        .unionAll(tulos.select("pvm"))
        .unionAll(tulos.select(F.col("l_pvm").alias("pvm")))
        .where(F.col("pvm").isNotNull())
        .distinct()
    )
    return used.select(
        "pvm",
        days.to_date("pvm").alias("paiva"),
        days.year_of("pvm").alias("vuosi"),
        days.month_of("pvm").alias("kuukausi"),
        days.week_of("pvm", params.SUNDAY).alias("viikko_su"),
        days.week_of("pvm", params.MONDAY).alias("viikko_ma"),
    )


def test_code_forms(tulos: DataFrame) -> DataFrame:
    """Each raw (code, group) pair with its comparison forms and measurement / covid classes."""
    covid_norm = [c.lower() for c in params.COVID_RESULT_CODES]
    excluded = lab.non_billable_codes(tulos).withColumn("_nb", F.lit(True))
    pairs = tulos.select("tns", "ryhma").distinct().select(
        "tns", "ryhma", codes.normal_form("tns").alias("tns_norm"), codes.normal_form("ryhma").alias("ryhma_norm")
    )
    return pairs.join(excluded, on="tns_norm", how="left").select(
        "tns", "ryhma", "tns_norm", "ryhma_norm",
        F.coalesce(F.col("_nb"), F.lit(False)).alias("non_billable"),
        F.coalesce(F.col("tns_norm").isin(covid_norm), F.lit(False)).alias("covid"),
    )
