"""Calendar rollups of attributed rows for reports and the BI load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import days

_MONEY = "decimal(38,4)"


def _chat_measures():
    return [
        F.sum("kaynti_summa").alias("kaynti_summa"),
        F.sum("lahetteen_summa").alias("lahetteen_summa"),
        F.sum("summa").alias("kokonais_summa"),
        F.count_distinct("ptr").alias("kayntien_lkm"),
        F.sum("lahete_tehty").cast("bigint").alias("tehdyt_lahetteet"),
        F.sum("lahete_kaytetty").cast("bigint").alias("kaytetyt_lahetteet"),
    ]


def _weekly_keys(week_start: str):
    return [
        F.col("laji").alias("aikalaji"),
        days.year_of("pvm").alias("vuosi"),
        days.week_of("pvm", week_start).alias("viikko"),
    ]


def chat_weekly(rows: DataFrame, week_start: str = params.SUNDAY) -> DataFrame:
    """Weekly chat euros (repeats counted), distinct visits, referrals made and used."""
    return rows.groupBy(*_weekly_keys(week_start)).agg(*_chat_measures())


def chat_monthly(rows: DataFrame) -> DataFrame:
    """Chat measures per visit type, year and month."""
    keys = [F.col("laji").alias("aikalaji"), days.year_of("pvm").alias("vuosi"), days.month_of("pvm").alias("kuukausi")]
    return rows.groupBy(*keys).agg(*_chat_measures())


def chat_weekly_value(rows: DataFrame, name: str, week_start: str = params.SUNDAY) -> DataFrame:
    """Weekly sum of referral euros, under the output column ``name``."""
    return rows.groupBy(*_weekly_keys(week_start)).agg(F.sum("lahetteen_summa").alias(name))


def chat_weekly_once_per_visit(pairs: DataFrame, week_start: str = params.SUNDAY) -> DataFrame:
    """Weekly chat euros with each visit billing row and each referral invoice counted once.

    A visit's own euros are counted once per (visit, invoice, amount) however
    many referrals matched it; a referral's euros once per (visit, referral,
    invoice, amount). Both de-duplications are per-week aggregations of the
    same attribution frame, joined on the week key.
    """
    keys = _weekly_keys(week_start)
    names = ["aikalaji", "vuosi", "viikko"]
    base = pairs.select(*keys, "ptr", "v_nro", "kaynti_summa", "labr_id", "l_nro", "lahetteen_summa")
    visit_part = (
        base.select(*names, "ptr", "v_nro", "kaynti_summa").distinct()
        .groupBy(*names)
        .agg(F.sum("kaynti_summa").alias("kaynti_summa"), F.count_distinct("ptr").alias("kayntien_lkm"))
    )
    referral_part = (
        base.select(*names, "ptr", "labr_id", "l_nro", "lahetteen_summa").distinct()
        .groupBy(*names)
        .agg(F.sum("lahetteen_summa").alias("lahetteen_summa"))
    )
    return visit_part.join(referral_part, on=names, how="inner").select(
        *names, "kaynti_summa", "lahetteen_summa", "kayntien_lkm"
    )


def _bi_keys(extra: tuple[str, ...]):
    return [
        "etns",
        F.col("laji").alias("aikalaji"),
        days.year_of("pvm").alias("vuosi"),
        days.month_of("pvm").alias("kuukausi"),
        days.week_of("pvm").alias("viikko"),
        "dg_ryhma",
        "lahete_kaytetty",
        "lahete_tehty",
        "maksaja",
        *extra,
    ]


def _bi_rollup(rows: DataFrame, key_column: str, extra: tuple[str, ...]) -> DataFrame:
    agg = rows.groupBy(*_bi_keys(extra)).agg(
        F.sum("kaynti_summa").cast(_MONEY).alias("kaynti_summa"),
        F.sum("lahetteen_summa").cast(_MONEY).alias("lahetteen_summa"),
        F.count_distinct("ptr").alias("kayntien_lkm"),
        F.count(key_column).alias("lab_lahetteiden_lkm"),
    ).withColumn("kokonais_summa", (F.col("kaynti_summa") + F.col("lahetteen_summa")).cast(_MONEY))
    return agg.select(
        "etns", "aikalaji", "vuosi", "kuukausi", "viikko", "kaynti_summa", "lahetteen_summa", "kokonais_summa",
        "kayntien_lkm", "lab_lahetteiden_lkm", "lahete_tehty", "lahete_kaytetty", "dg_ryhma", "maksaja", *extra,
    )


def lab_rollup(rows: DataFrame) -> DataFrame:
    """BI rollup of lab attribution rows by unit, visit type, calendar, flags, diagnosis, payer, test class."""
    return _bi_rollup(rows, "lab_kaynti", ("tutkimus",))


def lab_rollup_unused(rows: DataFrame) -> DataFrame:
    """BI rollup of visits that have an unused lab referral."""
    return lab_rollup(rows.where(F.col("lahete_tehty") == 1))


def imaging_rollup(rows: DataFrame) -> DataFrame:
    """BI rollup of imaging attribution rows; the referral count keeps its lab-style name."""
    return _bi_rollup(rows, "kuv_kaynti", ())
