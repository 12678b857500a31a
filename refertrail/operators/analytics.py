"""Follow-up analyses built on the attribution stages and the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes, days
from refertrail.params import DayWindow

_MONEY = "decimal(38,4)"


# ---------------------------------------------------------------- lab results

def referral_use_rate_monthly(tulos: DataFrame) -> DataFrame:
    """Lab referrals made, used and unused per month of referral and referring doctor.

    A referral is one ``ptr``; its month and doctor come from its earliest
    result row (ties: smallest doctor code). One aggregation per referral, then
    one per (month, doctor), both combined map-side.
    """
    per_referral = tulos.groupBy("ptr").agg(
        F.min(F.struct("l_pvm", "hlo")).alias("first"),
        F.max(F.col("lahete").isin("V", "N")).alias("is_used"),
        F.max(F.col("lahete") == "L").alias("has_unused"),
    )
    used = F.coalesce(F.col("is_used"), F.lit(False))
    unused = ~used & F.coalesce(F.col("has_unused"), F.lit(False))
    return (
        per_referral.groupBy(
            days.year_of("first.l_pvm").alias("vuosi"),
            days.month_of("first.l_pvm").alias("kuukausi"),
            F.col("first.hlo").alias("hlo"),
        )
        .agg(
            F.count(F.lit(1)).alias("made"),
            F.count_if(used).alias("used"),
            F.count_if(unused).alias("unused"),
        )
        .withColumn("use_rate", F.col("used").cast("double") / F.col("made").cast("double"))
    )


def _lag_rows(tulos: DataFrame) -> DataFrame:
    return (
        tulos.where(F.col("lahete").isin("V", "N") & F.col("pvm").isNotNull() & F.col("l_pvm").isNotNull())
        .distinct()
        .select(codes.normal_form("ryhma").alias("ryhma_norm"), (F.col("pvm") - F.col("l_pvm")).alias("lag"))
    )


def result_lag_days(tulos: DataFrame) -> DataFrame:
    """Distribution of days from referral to result per test group (repeated rows once)."""
    return _lag_rows(tulos).groupBy("ryhma_norm", "lag").agg(F.count(F.lit(1)).alias("rows"))


def approx_result_lag_median(tulos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of referral-to-result days per test group.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot group does
    not gather its rows in one task; rank error is about 1/accuracy.
    """
    return _lag_rows(tulos).groupBy("ryhma_norm").agg(
        F.percentile_approx("lag", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("lag", 0.9, accuracy).cast("int").alias("p90"),
        F.count(F.lit(1)).alias("rows"),
    )


# ---------------------------------------------------------------- visits

def approx_patients_monthly(aika: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per month with visits (HyperLogLog++ sketch)."""
    return (
        aika.where(codes.known_patient("ht"))
        .groupBy(days.year_of("pvm").alias("vuosi"), days.month_of("pvm").alias("kuukausi"))
        .agg(F.approx_count_distinct("ht", rsd).alias("patients"))
    )


def care_episodes(aika: DataFrame, gap_days: int = params.EPISODE_GAP_DAYS) -> DataFrame:
    """Chain each patient's visits into episodes separated by gaps over ``gap_days``.

    Visits are first collapsed to one row per (patient, day), so the ordered
    window per patient holds at most one row per calendar day however many
    visits a patient has; the window never sees more rows than days.
    """
    per_day = (
        aika.where(codes.known_patient("ht"))
        .groupBy("ht", "pvm")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(codes.chat_visit_type("laji")).alias("n_chat"),
        )
    )
    w = Window.partitionBy("ht").orderBy("pvm")
    starts = per_day.withColumn(
        "_new", F.when(F.col("pvm") - F.lag("pvm").over(w) > gap_days, 1).otherwise(0)
    ).withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy("ht", "_episode").agg(
        F.min("pvm").alias("alku"),
        F.max("pvm").alias("loppu"),
        F.sum("n").alias("visits"),
        F.sum("n_chat").alias("chat_visits"),
    ).select("ht", "alku", "loppu", "visits", "chat_visits")


# ---------------------------------------------------------------- imaging

def imaging_turnaround(lausunto: DataFrame, rad: DataFrame, palkkiot: DataFrame) -> DataFrame:
    """Days from imaging referral to study per modality group and referral year.

    Studies with a code missing from the price list stay in, under a NULL group.
    """
    studies = rad.where(F.col("kuv_pvm") > 0).select("guid", "koodi", "kuv_pvm")
    j = (
        studies.join(lausunto.select("guid", "lah_pvm"), on="guid", how="inner")
        .join(palkkiot.select("koodi", "tunnus"), on="koodi", how="left")
        .withColumn("days", F.col("kuv_pvm") - F.col("lah_pvm"))
    )
    return j.groupBy(days.year_of("lah_pvm").alias("vuosi"), "tunnus").agg(
        F.count(F.lit(1)).alias("studies"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.avg("days").cast("double").alias("avg_days"),
    )


# ---------------------------------------------------------------- lab referrals

def covid_referrals_weekly(referrals: DataFrame) -> DataFrame:
    """Weekly covid-test referrals used and unused, and their billed euros, by referral week."""
    r = referrals.where((F.col("tutkimus") == "Covid") & F.col("lablah_pvm").isNotNull())
    return r.groupBy(days.year_of("lablah_pvm").alias("vuosi"), days.week_of("lablah_pvm").alias("viikko")).agg(
        F.count_if(F.col("lahete") == "V").alias("used_rows"),
        F.count_if(F.col("lahete") == "L").alias("unused_rows"),
        F.sum("summa").cast(_MONEY).alias("euros"),
    )


def top_referring_doctors(referrals: DataFrame, top: int = 20) -> DataFrame:
    """Per year, the ``top`` referring doctors by euros of used lab referrals.

    Rows are aggregated to one per (year, doctor) before ranking, so the
    ranking window holds one row per doctor and year.
    """
    per_doc = (
        referrals.where((F.col("lahete") == "V") & F.col("lablah_pvm").isNotNull())
        .groupBy(days.year_of("lablah_pvm").alias("vuosi"), "lkri")
        .agg(F.sum("summa").cast(_MONEY).alias("euros"), F.count(F.lit(1)).alias("referrals"))
    )
    w = Window.partitionBy("vuosi").orderBy(F.col("euros").desc_nulls_last(), F.col("lkri").asc_nulls_last())
    return (
        per_doc.withColumn("sija", F.row_number().over(w))
        .where(F.col("sija") <= top)
        .select("vuosi", F.col("sija").cast("int").alias("sija"), "lkri", "euros", "referrals")
    )


def lab_billing_without_referral(used_lab: DataFrame, used_covid: DataFrame) -> DataFrame:
    """Billed lab euros with no matching referral day, per billing month and test class."""
    rows = used_lab.unionByName(used_covid).where(F.col("lablah_pvm").isNull())
    return rows.groupBy(
        days.year_of("pvm").alias("vuosi"), days.month_of("pvm").alias("kuukausi"), "tutkimus"
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("summa").cast(_MONEY).alias("euros"))


# ---------------------------------------------------------------- chat

def value_per_chat_referral(used_pairs: DataFrame) -> DataFrame:
    """Yearly euro value of one used lab referral made from a chat visit.

    Each referral invoice amount counts once however many visit rows carry it.
    """
    y = days.year_of("pvm").alias("vuosi")
    refs = used_pairs.groupBy(y).agg(F.count_distinct("labr_id").alias("referrals"))
    euros = (
        used_pairs.select(days.year_of("pvm").alias("vuosi"), "labr_id", "l_nro", "lahetteen_summa")
        .distinct()
        .groupBy("vuosi")
        .agg(F.sum("lahetteen_summa").cast("decimal(32,2)").alias("euros"))
    )
    return refs.join(euros, on="vuosi", how="inner").select(
        "vuosi", "referrals", "euros",
        F.round(F.col("euros") / F.col("referrals"), 2).cast("decimal(32,2)").alias("value_per_referral"),
    )


def visit_value_by_referral_yearly(
    aika: DataFrame, visit_value: DataFrame, lab_referrals: DataFrame, imaging_referrals: DataFrame,
    window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """Yearly count and own billed value of visits with and without lab or imaging referrals.

    A visit has a lab referral when a used lab referral is keyed to its
    patient, day and doctor, or an unused one to its patient and day; it has
    an imaging referral when one is keyed to its patient, day and doctor (the
    same rules as the BI attribution). Its value is the sum of its own billing
    rows of the same patient, day and doctor, counted once per visit. Every
    right-hand side is reduced to one row per join key first, so each visit
    stays one row.
    """
    visits = aika.where(
        (F.col("pvm") >= window.min_day) & (F.col("pvm") <= window.upper) & codes.real_patient("ht")
    ).select("ptr", "lkri", "ht", "pvm", "laji", days.visit_key("ht", "pvm").alias("kaynti"))
    value = visit_value.groupBy("lkri", "ht", "pvm").agg(F.sum("summa").alias("arvo"))
    used_lab = (
        lab_referrals.where(F.col("lab_kaynti").isNotNull())
        .select(F.col("lab_kaynti").alias("kaynti"), "lkri").distinct().withColumn("_used_lab", F.lit(True))
    )
    unused_lab = (
        lab_referrals.where(F.col("lahete") != "V")
        .select(days.visit_key("ht", "lablah_pvm").alias("kaynti")).distinct().withColumn("_unused_lab", F.lit(True))
    )
    imaging_keys = (
        imaging_referrals.where(F.col("kuv_kaynti").isNotNull())
        .select(F.col("kuv_kaynti").alias("kaynti"), "lkri").distinct().withColumn("_imaging", F.lit(True))
    )
    per_visit = (
        visits.join(value, ["lkri", "ht", "pvm"], "left")
        .join(used_lab, ["kaynti", "lkri"], "left")
        .join(unused_lab, ["kaynti"], "left")
        .join(imaging_keys, ["kaynti", "lkri"], "left")
        .select(
            days.year_of("pvm").alias("vuosi"),
            F.col("laji").alias("aikalaji"),
            F.when(F.col("_used_lab") | F.col("_unused_lab"), 1).otherwise(0).alias("lab_lahete"),
            F.when(F.col("_imaging"), 1).otherwise(0).alias("kuva_lahete"),
            F.coalesce(F.col("arvo"), F.lit(0)).alias("arvo"),
        )
    )
    money = "decimal(38,2)"
    return (
        per_visit.groupBy("vuosi", "aikalaji", "lab_lahete", "kuva_lahete")
        .agg(F.count(F.lit(1)).alias("kaynnit"), F.sum("arvo").cast(money).alias("euros"))
        .withColumn("euros_per_visit", F.round(F.col("euros") / F.col("kaynnit"), 2).cast(money))
    )


def referrals_per_visit_yearly(
    aika: DataFrame, lab_referrals: DataFrame, imaging_referrals: DataFrame,
    window: DayWindow = params.LOAD_WINDOW,
) -> DataFrame:
    """Yearly number of lab and imaging referrals attached to booked visits, per visit type.

    Referrals attach to visits by the BI rules: used lab referrals and imaging
    referrals by patient, day and doctor, unused lab referrals by patient and
    referral day. Referral rows are counted per key before the join, so each
    visit stays one row; a referral that fits two visits counts for both.
    """
    visits = aika.where(
        (F.col("pvm") >= window.min_day) & (F.col("pvm") <= window.upper) & codes.real_patient("ht")
    ).select("lkri", "pvm", "laji", days.visit_key("ht", "pvm").alias("kaynti"))
    used_lab = (
        lab_referrals.where(F.col("lab_kaynti").isNotNull())
        .groupBy(F.col("lab_kaynti").alias("kaynti"), "lkri").agg(F.count(F.lit(1)).alias("_used_lab"))
    )
    unused_lab = (
        lab_referrals.where(F.col("lahete") != "V")
        .groupBy(days.visit_key("ht", "lablah_pvm").alias("kaynti")).agg(F.count(F.lit(1)).alias("_unused_lab"))
    )
    imaging_keys = (
        imaging_referrals.where(F.col("kuv_kaynti").isNotNull())
        .groupBy(F.col("kuv_kaynti").alias("kaynti"), "lkri").agg(F.count(F.lit(1)).alias("_imaging"))
    )
    zero = F.lit(0).cast("bigint")
    per_visit = (
        visits.join(used_lab, ["kaynti", "lkri"], "left")
        .join(unused_lab, ["kaynti"], "left")
        .join(imaging_keys, ["kaynti", "lkri"], "left")
        .select(
            days.year_of("pvm").alias("vuosi"),
            F.col("laji").alias("aikalaji"),
            (F.coalesce("_used_lab", zero) + F.coalesce("_unused_lab", zero)).alias("lab"),
            F.coalesce("_imaging", zero).alias("kuva"),
        )
    )
    return (
        per_visit.groupBy("vuosi", "aikalaji")
        .agg(
            F.count(F.lit(1)).alias("kaynnit"),
            F.sum("lab").alias("lab_lahetteet"),
            F.sum("kuva").alias("kuva_lahetteet"),
        )
        .withColumn("lab_per_kaynti", F.col("lab_lahetteet") / F.col("kaynnit"))
        .withColumn("kuva_per_kaynti", F.col("kuva_lahetteet") / F.col("kaynnit"))
    )


def chat_fanout_audit(visits_in_window: DataFrame, billed_visits: DataFrame, priced: DataFrame,
                      attribution_rows: DataFrame) -> DataFrame:
    """Rows, euros and distinct visits after each chat stage, exposing join fan-out."""
    m = "decimal(33,2)"
    parts = [
        visits_in_window.agg(
            F.lit("visits_in_window").alias("stage"), F.count(F.lit(1)).alias("rows"),
            F.lit(0).cast(m).alias("euros"), F.count_distinct("ptr").alias("distinct_visits"),
        ),
        billed_visits.agg(
            F.lit("billed_chat_visits").alias("stage"), F.count(F.lit(1)).alias("rows"),
            F.sum("summa").cast(m).alias("euros"), F.count_distinct("ptr").alias("distinct_visits"),
        ),
        priced.agg(
            F.lit("lab_referrals_priced").alias("stage"), F.count(F.lit(1)).alias("rows"),
            F.sum("summa").cast(m).alias("euros"), F.lit(None).cast("bigint").alias("distinct_visits"),
        ),
        attribution_rows.agg(
            F.lit("chat_attribution").alias("stage"), F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("kaynti_summa") + F.col("lahetteen_summa")).cast(m).alias("euros"),
            F.count_distinct("ptr").alias("distinct_visits"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chat_weekly_by_payer(pairs_with_payer: DataFrame, week_start: str = params.SUNDAY) -> DataFrame:
    """Older weekly chat variant split by payer: row counts, euros and referral counts.

    Groups by week, payer and the two referral flags; the flags are shown as
    columns so that rows with equal visible keys can be told apart.
    """
    keys = [
        F.col("laji").alias("aikalaji"),
        days.year_of("pvm").alias("vuosi"),
        days.week_of("pvm", week_start).alias("viikko"),
        "lahete_kaytetty",
        "lahete_tehty",
        "maksaja",
    ]
    return pairs_with_payer.groupBy(*keys).agg(
        F.sum("lahete_tehty").cast("bigint").alias("tehdyt_lahetteet"),
        F.sum("lahete_kaytetty").cast("bigint").alias("kaytetyt_lahetteet"),
        F.count(F.lit(1)).alias("kayntien_maara"),
        F.sum("kaynti_summa").alias("kaynti_summa"),
        F.sum("lahetteen_summa").alias("lahetteen_summa"),
        F.sum("summa").alias("kokonais_summa"),
        F.count_distinct("ptr").alias("kayntien_lkm"),
        F.count("labr_id").alias("lab_lahetteiden_lkm"),
    ).select(
        "aikalaji", "vuosi", "viikko", "lahete_kaytetty", "lahete_tehty", "tehdyt_lahetteet",
        "kaytetyt_lahetteet", "maksaja", codes.payer_class("maksaja").alias("maksaja_tyyppi"),
        "kayntien_maara", "kaynti_summa", "lahetteen_summa", "kokonais_summa", "kayntien_lkm",
        "lab_lahetteiden_lkm",
    )
