"""What visits and their referrals bring in: margins, contents of referrals, episodes and referral rates.

Lines and referrals are reduced to the keys they are counted by before they
meet visits, so no match repeats a euro or a referral.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import codes, days, money
from refertrail.operators import lab
from refertrail.params import DayWindow

_CENTS = "decimal(32,2)"
_MONEY = "decimal(38,4)"


def _or_zero(c: F.Column, dtype: str) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(dtype)


def referral_margin(used_pairs: DataFrame, lab_lines: DataFrame, product_costs: DataFrame) -> DataFrame:
    """Yearly margin of used lab referrals made from chat visits: what was billed for them less what the tests cost.

    ``used_pairs`` are chat pairs with a used referral, ``lab_lines`` the lab billing of both sources. The lines on the invoices
    of a referral's patient and day belong to it, whoever is named as referrer. They are picked by a semi join, so a line
    counts once however many referrals and visits reach it. Credit lines take sales and costs back. Lines of products
    without a known cost have no part in the margin; their sales are shown apart.
    """
    year = days.year_of("pvm").alias("vuosi")
    referrals = used_pairs.groupBy(days.year_of("l_pvm").alias("vuosi")).agg(F.count_distinct("labr_id").alias("referrals"))
    invoices = used_pairs.select(F.col("l_ht").alias("ht"), F.col("l_pvm").alias("pvm"), F.col("l_nro").alias("nro"))
    cost = F.col("kulu") * F.col("lkm")
    billed = (
        lab_lines.join(invoices, ["ht", "pvm", "nro"], "left_semi")
        .join(product_costs.select("koodi", "kulu"), "koodi", "left")
        .groupBy(year)
        .agg(F.sum(F.when(cost.isNotNull(), F.col("m_mk"))).alias("sales"), F.sum(cost).alias("costs"),
             F.sum(F.when(cost.isNull(), F.col("m_mk"))).alias("uncosted_sales"))
    )
    return (
        referrals.join(billed, "vuosi", "left")
        .select("vuosi", "referrals", _or_zero(F.col("sales"), _CENTS).alias("sales"), _or_zero(F.col("costs"), _MONEY).alias("costs"),
                _or_zero(F.col("uncosted_sales"), _CENTS).alias("uncosted_sales"))
        .withColumn("margin", (F.col("sales") - F.col("costs")).cast(_MONEY))
        .withColumn("margin_per_referral", money.each("margin", "referrals"))
    )


def chat_referral_tests(used_pairs: DataFrame, results: DataFrame) -> DataFrame:
    """Which lab tests used referrals from chat visits contain, per test group and code in normal form.

    ``results`` are billable result rows; repeated ones count once. A referral counts for each of its
    tests. ``share`` is out of all referrals of ``used_pairs``.
    """
    referrals = used_pairs.select(F.col("labr_id").alias("ptr")).distinct()
    tests = results.distinct().join(referrals, "ptr", "left_semi")
    return (
        tests.groupBy(codes.normal_form("ryhma").alias("ryhma_norm"), codes.normal_form("tns").alias("tns_norm"))
        .agg(F.count_distinct("ptr").alias("referrals"), F.count(F.lit(1)).alias("result_rows"))
        .withColumn("share", F.col("referrals").cast("double") / referrals.select(F.count("ptr")).scalar().cast("double"))
    )


def episode_value_by_start(
    aika: DataFrame, laskut: DataFrame, kaynnit: DataFrame, tulos: DataFrame, lausunto: DataFrame,
    gap_days: int = params.EPISODE_GAP_DAYS,
) -> DataFrame:
    """What whole care episodes bill, by year, type of the first visit, and whether they led to a referral.

    An episode lasts from its first visit until ``gap_days`` after its last, so a day belongs to the episode of the
    last visit up to it, unless that is longer ago. Visits, lines and referrals are therefore summed per patient
    and day first, wherever they lie; the window over a patient then holds one row for each day at most.
    """
    def facts(df: DataFrame, day: str, **values: F.Column) -> DataFrame:
        nothing = {"ptr": "bigint", "laji": "string", "m_mk": "decimal(12,2)", "referred": "boolean"}
        return df.where(codes.known_patient("ht")).select(
            "ht", F.col(day).alias("day"), *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in nothing.items()])

    made = lab.without_measurements(tulos.select("ht", "l_pvm", "tns"), lab.non_billable_codes(tulos))
    per_day = (
        reduce(DataFrame.unionByName, [
            facts(aika, "pvm", ptr=F.col("ptr"), laji=F.upper(codes.trimmed("laji"))),
            facts(laskut, "pvm", m_mk=F.col("m_mk")),
            facts(kaynnit, "pvm", m_mk=F.col("m_mk")),
            facts(made, "l_pvm", referred=F.lit(True)),
            facts(lausunto, "lah_pvm", referred=F.lit(True)),
        ])
        .groupBy("ht", "day")
        .agg(F.count("ptr").alias("visits"), F.min_by("laji", "ptr").alias("laji"), F.sum("m_mk").alias("euros"),
             F.max("referred").alias("referred"))
    )
    visit_day = F.when(F.col("visits") > 0, F.col("day"))
    in_order = Window.partitionBy("ht").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max(visit_day).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(visit_day.isNotNull() & (before.isNull() | (F.col("day") - before > gap_days)), F.col("day"))
    episodes = (
        per_day.select("*", starts.alias("start"), F.max(visit_day).over(so_far).alias("last_visit"))
        .where(F.col("day") - F.col("last_visit") <= gap_days)
        .withColumn("alku", F.max("start").over(so_far))
        .groupBy("ht", "alku")
        .agg(F.min_by("laji", F.when(F.col("visits") > 0, F.col("day"))).alias("start_type"), F.sum("visits").alias("visits"),
             F.sum("euros").alias("euros"), F.coalesce(F.max("referred"), F.lit(False)).alias("referred"))
    )
    return (
        episodes.groupBy(days.year_of("alku").alias("vuosi"), "start_type", "referred")
        .agg(F.count(F.lit(1)).alias("episodes"), F.sum("visits").alias("visits"), _or_zero(F.sum("euros"), _CENTS).alias("euros"))
        .withColumn("euros_per_episode", money.each("euros", "episodes"))
    )


def referral_rate_by_diagnosis(visits_with_diagnosis: DataFrame, tulos: DataFrame, lausunto: DataFrame) -> DataFrame:
    """Yearly share of visits whose doctor made a lab or an imaging referral that day, per diagnosis group.

    A visit counts once in each of its groups, however many lines, diagnosis rows and referrals match it:
    referrals are reduced to whether there is one. Visits without a diagnosis form the NULL group.
    """
    group = F.upper(codes.trimmed("dg_ryhma"))
    visits = visits_with_diagnosis.where(~codes.is_blank("ht")).select(
        "ptr", "lkri", "ht", "pvm", F.when(group != "", group).alias("diagnosis")).distinct()
    made = lab.without_measurements(tulos.select("hlo", "ht", "l_pvm", "tns"), lab.non_billable_codes(tulos))
    yes, no = F.lit(True), F.lit(False)
    referrals = (
        made.select(F.col("hlo").alias("lkri"), "ht", F.col("l_pvm").alias("pvm"), yes.alias("lab"), no.alias("imaging"))
        .union(lausunto.select("lah_tri", "ht", "lah_pvm", no, yes))
        .where(codes.real_patient("ht"))
        .groupBy("lkri", "ht", "pvm").agg(F.max("lab").alias("lab"), F.max("imaging").alias("imaging"))
    )
    share = lambda c: F.col(c).cast("double") / F.col("visits").cast("double")
    return (
        visits.join(referrals, ["lkri", "ht", "pvm"], "left")
        .groupBy(days.year_of("pvm").alias("vuosi"), "diagnosis")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if("lab").alias("lab_visits"), F.count_if("imaging").alias("imaging_visits"))
        .withColumns({"lab_share": share("lab_visits"), "imaging_share": share("imaging_visits")})
    )


def _visit_type(laji: str) -> F.Column:
    return F.upper(codes.trimmed(laji))


def chat_follow_up_visits(aika: DataFrame, within_days: int = params.EPISODE_GAP_DAYS) -> DataFrame:
    """How often another visit of the patient follows a chat visit within ``within_days``, of which type, and with the same doctor.

    The next visit is the day's next one, or the first of the patient's next day with visits. So windows hold the visits of
    a day, or one row for each day, however many visits a patient has.
    """
    visit = F.struct("pvm", "ptr", "lkri", _visit_type("laji").alias("type"))
    visits = aika.where(codes.known_patient("ht")).select("ht", "pvm", "ptr", "lkri", "laji", visit.alias("visit"))
    first = visits.groupBy("ht", "pvm").agg(F.min_by("visit", "ptr").alias("first"))
    later = first.select("ht", "pvm", F.lead("first").over(Window.partitionBy("ht").orderBy("pvm")).alias("later"))
    chats = (
        visits.withColumn("same_day", F.lead("visit").over(Window.partitionBy("ht", "pvm").orderBy("ptr")))
        .where(codes.chat_visit_type("laji")).join(later, ["ht", "pvm"])
        .withColumn("next", F.coalesce("same_day", "later"))
    )
    followed = F.coalesce(F.col("next.pvm") - F.col("pvm") <= within_days, F.lit(False))
    counted = (
        chats.select("pvm", "lkri", followed.alias("followed"), F.when(followed, F.col("next")).alias("next"))
        .groupBy(days.year_of("pvm").alias("vuosi"), "followed", F.col("next.type").alias("next_type"))
        .agg(F.count(F.lit(1)).alias("chat_visits"), F.count_if(F.col("next.lkri") == F.col("lkri")).alias("same_doctor"),
             F.avg(F.col("next.pvm") - F.col("pvm")).alias("avg_days"))
    )
    of_year = F.sum("chat_visits").over(Window.partitionBy("vuosi"))
    return counted.withColumn("share", F.col("chat_visits").cast("double") / of_year.cast("double"))


def doctor_referral_index(aika: DataFrame, tulos: DataFrame, diagnoses: DataFrame, window: DayWindow = params.LOAD_WINDOW) -> DataFrame:
    """How many of a doctor's visits led to a lab referral, against what colleagues' visits of the same kind would give.

    Visits are of one kind if year, type and chapter of the diagnosis agree. An index of 1 means as many referrals as expected.
    """
    owner = ("lkri", "ht", "pvm")
    made = lab.without_measurements(tulos.select("hlo", "ht", "l_pvm", "tns"), lab.non_billable_codes(tulos))
    referred = made.select(F.col("hlo").alias("lkri"), "ht", F.col("l_pvm").alias("pvm")).distinct().withColumn("referred", F.lit(1))
    chapter = F.upper(F.substring("dg_koodi", 1, 1))
    chapters = diagnoses.where(~codes.is_blank("dg_koodi")).groupBy(F.col("hlo_xxx").alias("lkri"), "ht", F.col("pvm_xxx").alias("pvm")).agg(
        F.min(chapter).alias("chapter"))
    visits = aika.where(F.col("pvm").between(window.min_day, window.upper) & codes.known_patient("ht"))
    per_kind = (
        visits.select(*owner, _visit_type("laji").alias("type")).join(referred, list(owner), "left").join(chapters, list(owner), "left")
        .groupBy(days.year_of("pvm").alias("vuosi"), "lkri", "type", "chapter")
        .agg(F.count(F.lit(1)).alias("visits"), F.count("referred").alias("referred"))
    )
    kind = Window.partitionBy("vuosi", "type", "chapter")
    expected = F.col("visits") * (F.sum("referred").over(kind).cast("double") / F.sum("visits").over(kind))
    return (
        per_kind.withColumn("expected", expected)
        .groupBy("vuosi", "lkri").agg(*[F.sum(c).alias(c) for c in ("visits", "referred", "expected")])
        .withColumn("index", F.when(F.col("expected") > 0, F.col("referred") / F.col("expected")))
    )


def tests_ordered_together(tulos: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more lab tests that at least ``min_share`` of all referrals contain, as a base for test packages.

    ``lift`` is how many times more often a set occurs than if its tests were ordered independently of each other.
    """
    from pyspark.ml.fpm import FPGrowth

    tests = lab.without_measurements(tulos.where("tns is not null"), lab.non_billable_codes(tulos))
    referrals = tests.groupBy("ptr").agg(F.collect_set(codes.normal_form("tns")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_share).fit(referrals).freqItemsets
    total = referrals.select(F.count("ptr")).scalar().cast("double")
    shares = found.select(F.array_join(F.array_sort("items"), " | ").alias("tests"), "items", F.size("items").alias("size"),
                          F.col("freq").alias("referrals"), (F.col("freq").cast("double") / total).alias("share"))
    single = shares.where("size = 1").select(F.col("items")[0].alias("item"), F.col("share").alias("alone"))
    chance = (shares.where("size > 1").select("tests", F.explode("items").alias("item")).join(single, "item")
              .groupBy("tests").agg(F.product("alone").alias("chance")))
    return shares.join(chance, "tests").select("tests", "size", "referrals", "share", (F.col("share") / F.col("chance")).alias("lift"))
