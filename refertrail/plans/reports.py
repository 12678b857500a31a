"""One function per report: ``(spark, source_dir) -> DataFrame`` with default parameters.

``source_dir`` holds the source tables as ``<table>.parquet``. Each function
validates the tables it reads, plans the stages it needs and returns the
lazy result; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refertrail import params
from refertrail.operators import (
    analytics, attribution, billing, doctors, imaging, lab, quality, rollups, sales, value_chain,
)
from refertrail.plans import jobs
from refertrail.plans.pipelines import JOB_TABLES, ChatPipeline, LoadPipeline
from refertrail.sources.schema_check import source_schema_check as _schema_check
from refertrail.sources.tables import Sources
from refertrail.streaming.batches import state_root
from refertrail.streaming import chat_weekly as chat_stream
from refertrail.streaming import daily_billing, source_landing
from refertrail.streaming.chat_weekly import CHAT_STREAM_TABLES, run_chat_weekly
from refertrail.streaming.daily_billing import run_daily_billing
from refertrail.streaming.sources import StreamSource


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _chat(spark: SparkSession, source_dir: str) -> ChatPipeline:
    return ChatPipeline(_src(spark, source_dir))


def _load(spark: SparkSession, source_dir: str, day_owner: str = imaging.REPORT_DAY) -> LoadPipeline:
    return LoadPipeline(_src(spark, source_dir), imaging_day_owner=day_owner)


# ---------------------------------------------------------------- chat analysis

def non_billable_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab.non_billable_codes(_src(spark, source_dir).table("tulos"))


def eligible_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.eligible_doctors(_src(spark, source_dir).table("eres_vrk_toimikortti"))


def visit_billing_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _chat(spark, source_dir).visit_billing_totals


def referral_billing_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _chat(spark, source_dir).referral_billing_totals


def payers_in_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.payers_in_window(_src(spark, source_dir).table("maksut"), params.LOAD_WINDOW)


def billed_chat_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _chat(spark, source_dir).billed_chat_visits


def billable_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return _chat(spark, source_dir).billable_results


def lab_referrals_priced(spark: SparkSession, source_dir: str) -> DataFrame:
    return _chat(spark, source_dir).lab_referrals_priced


def chat_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.chat_attribution(_chat(spark, source_dir).pairs)


def chat_attribution_used(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.chat_attribution(attribution.used_only(_chat(spark, source_dir).pairs))


def chat_attribution_unused(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.chat_attribution(attribution.unused_only(_chat(spark, source_dir).pairs))


def chat_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.chat_weekly(_chat(spark, source_dir).pairs)


def chat_weekly_used(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.chat_weekly(attribution.used_only(_chat(spark, source_dir).pairs))


def chat_weekly_used_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.chat_weekly_value(attribution.used_only(_chat(spark, source_dir).pairs), "kaytetyt_lahetteet_summa")


def chat_weekly_unused_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.chat_weekly_value(
        attribution.unused_only(_chat(spark, source_dir).pairs), "kayttamattomat_lahetteet_summa"
    )


def chat_weekly_monday(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.chat_weekly(_chat(spark, source_dir).pairs, params.MONDAY)


def chat_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.chat_monthly(_chat(spark, source_dir).pairs)


def chat_weekly_once_per_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.chat_weekly_once_per_visit(_chat(spark, source_dir).pairs)


def chat_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _chat(spark, source_dir)
    return analytics.chat_fanout_audit(p.visits_in_window, p.billed_chat_visits, p.lab_referrals_priced, p.pairs)


def value_per_chat_referral(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.value_per_chat_referral(attribution.used_only(_chat(spark, source_dir).pairs))


def referral_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly margin of a used lab referral made from a chat visit: billed lab euros less the costs of the tests."""
    p = _chat(spark, source_dir)
    lines = billing.lab_lines(*[p.src.table(t) for t in ("laskut", "kaynnit", "palkkiot")], p.window)
    return value_chain.referral_margin(attribution.used_only(p.pairs), lines, p.src.table("tuotekulut"))


def chat_referral_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which lab tests the used referrals from chat visits contain."""
    p = _chat(spark, source_dir)
    return value_chain.chat_referral_tests(attribution.used_only(p.pairs), p.billable_results)


def chat_weekly_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older chat variant: licentiates eligible, measurements kept, every pair kept, split by payer."""
    src = _src(spark, source_dir)
    p = ChatPipeline(src, patterns=params.ELIGIBLE_SPECIALTY_PATTERNS_WITH_LICENTIATES)
    results = lab.non_covid_results(src.table("tulos"), p.window)
    labs = lab.lab_referrals_priced(results, p.referral_billing_totals, p.eligible_doctors, distinct=False)
    pairs = attribution.chat_pairs(p.billed_chat_visits, labs, positive_only=False)
    payers = doctors.payers_in_window(src.table("maksut"), p.window)
    return analytics.chat_weekly_by_payer(attribution.with_payer_of_visit(pairs, payers))


# ---------------------------------------------------------------- lab load

def used_lab_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).used_lab_referrals


def unused_lab_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).unused_lab_referrals


def used_covid_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).used_covid_referrals


def lab_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).lab_referrals


def visit_value_excl_lab_imaging(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).visit_value


def visits_with_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).visits_with_diagnosis


def lab_attribution_used(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).lab_attribution_used


def lab_attribution_unused(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).lab_attribution_unused


def lab_rollup_used(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.lab_rollup(_load(spark, source_dir).lab_attribution_used)


def lab_rollup_unused(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.lab_rollup_unused(_load(spark, source_dir).lab_attribution_unused)


def visit_value_by_referral_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly number and value of visits with and without lab or imaging referrals, from 2019 to today."""
    p = _load(spark, source_dir)
    return analytics.visit_value_by_referral_yearly(
        p.src.table("aika"), p.visit_value, p.lab_referrals, p.imaging_referrals, p.window
    )


def referrals_per_visit_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly lab and imaging referrals attached to booked visits, per visit type, from 2019 to today."""
    p = _load(spark, source_dir)
    return analytics.referrals_per_visit_yearly(p.src.table("aika"), p.lab_referrals, p.imaging_referrals, p.window)


def covid_referrals_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.covid_referrals_weekly(_load(spark, source_dir).lab_referrals)


def top_referring_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_referring_doctors(_load(spark, source_dir).lab_referrals)


def lab_billing_without_referral(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _load(spark, source_dir)
    return analytics.lab_billing_without_referral(p.used_lab_referrals, p.used_covid_referrals)


# ---------------------------------------------------------------- imaging load

def used_imaging_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return imaging.used_imaging_referrals(
        src.table("laskut"), src.table("kaynnit"), src.table("palkkiot"), src.table("lausunto"),
        src.table("rad_tutkimus"),
    )


def unused_imaging_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return imaging.unused_imaging_referrals(src.table("palkkiot"), src.table("lausunto"), src.table("rad_tutkimus"))


def unused_imaging_study_day_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return imaging.unused_imaging_referrals(
        src.table("palkkiot"), src.table("lausunto"), src.table("rad_tutkimus"), day_owner=imaging.STUDY_DAY
    )


def imaging_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).imaging_referrals


def imaging_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir).imaging_attribution


def imaging_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.imaging_rollup(_load(spark, source_dir).imaging_attribution)


def imaging_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return analytics.imaging_turnaround(src.table("lausunto"), src.table("rad_tutkimus"), src.table("palkkiot"))


# ---------------------------------------------------------------- sources and quality

def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the tables of the jobs have the columns and types these need."""
    return _schema_check(_src(spark, source_dir), JOB_TABLES)


def day_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.day_calendar(s.table("aika"), s.table("laskut"), s.table("kaynnit"), s.table("tulos"))


def test_code_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.test_code_forms(_src(spark, source_dir).table("tulos"))


def payer_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.payer_class(_src(spark, source_dir).table("maksut"))


def line_value_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.line_value_hours(_src(spark, source_dir).table("laskut"))


def billing_source_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.billing_source_overlap(s.table("laskut"), s.table("kaynnit"))


def repeated_billing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.repeated_billing_lines(s.table("laskut"), s.table("kaynnit"))


def source_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.source_quality_profile(
        s.table("aika"), s.table("laskut"), s.table("kaynnit"), s.table("tulos"), s.table("lausunto")
    )


def price_list_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.price_list_conflicts(s.table("palkkiot"), s.table("laskut"), s.table("kaynnit"))


def doctors_with_two_specialties(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.doctors_with_two_specialties(_src(spark, source_dir).table("eres_vrk_toimikortti"))


def visits_without_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.visits_without_billing(s.table("aika"), s.table("laskut"), s.table("kaynnit"))


def referral_use_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.referral_use_rate_monthly(_src(spark, source_dir).table("tulos"))


def result_lag_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.result_lag_days(_src(spark, source_dir).table("tulos"))


def approx_result_lag_median(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_result_lag_median(_src(spark, source_dir).table("tulos"))


def approx_patients_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_patients_monthly(_src(spark, source_dir).table("aika"))


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.care_episodes(_src(spark, source_dir).table("aika"))


def episode_value_by_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """What care episodes bill, by the type of visit that opened them and by whether they led to a referral."""
    s = _src(spark, source_dir)
    return value_chain.episode_value_by_start(*[s.table(t) for t in ("aika", "laskut", "kaynnit", "tulos", "lausunto")])


def referral_rate_by_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly share of visits that led to a lab or an imaging referral, per diagnosis group, from 2019 to today."""
    p = _load(spark, source_dir)
    return value_chain.referral_rate_by_diagnosis(p.visits_with_diagnosis, p.src.table("tulos"), p.src.table("lausunto"))


def chat_follow_up_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often another visit follows a chat visit within two weeks, of which type and with the same doctor."""
    return value_chain.chat_follow_up_visits(_src(spark, source_dir).table("aika"))


def doctor_referral_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which doctors refer to the lab more or less often than colleagues do for the same kinds of visits, from 2019 to today."""
    s = _src(spark, source_dir)
    return value_chain.doctor_referral_index(s.table("aika"), s.table("tulos"), s.table("kertomusdiagnoosit"))


def tests_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of lab tests that doctors often order in one referral."""
    return value_chain.tests_ordered_together(_src(spark, source_dir).table("tulos"))


def _lines(s: Sources) -> DataFrame:
    return sales.billing_lines(s.table("laskut"), s.table("kaynnit"), s.table("palkkiot"), params.LOAD_WINDOW)


def gross_and_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly lab, imaging and other sales at list price and as billed, per class of payer, from 2019 to today."""
    s = _src(spark, source_dir)
    return sales.gross_and_net_sales(_lines(s), s.table("maksut"))


def bi_load_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which billed euros the BI rollups show, lose, or show more than once, from 2019 to today."""
    s = _src(spark, source_dir)
    return sales.bi_load_coverage(_lines(s), s.table("aika"))


def unused_referral_potential(spark: SparkSession, source_dir: str) -> DataFrame:
    """What lab tests that were ordered but never taken would have brought in."""
    return sales.unused_referral_potential(*[_src(spark, source_dir).table(t) for t in ("tulos", "laskut", "kaynnit")])


# ---------------------------------------------------------------- whole jobs

def chat_referral_weekly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chat job with default parameters, writing under the session's warehouse."""
    return jobs.chat_referral_weekly_job(spark, source_dir, jobs.default_output_root(spark))


def lab_referral_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lab BI load from 2019 to today, writing under the session's warehouse."""
    return jobs.lab_referral_load_job(spark, source_dir, jobs.default_output_root(spark))


def imaging_referral_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The imaging BI load from 2019 to today, writing under the session's warehouse."""
    return jobs.imaging_referral_load_job(spark, source_dir, jobs.default_output_root(spark))


def visit_referral_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, referrals and euros per doctor, patient and day from 2019 to today, written under the session's warehouse."""
    return jobs.visit_referral_value_job(spark, source_dir, jobs.default_output_root(spark))


def referral_lifecycle_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lab and imaging referral from 2019 to today with its visit, result and bill, written under the session's warehouse."""
    return jobs.referral_lifecycle_job(spark, source_dir, jobs.default_output_root(spark))


# ---------------------------------------------------------------- streams

def streaming_daily_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily billed euros per source, with both billing tables read as streams.

    Checkpoint and output live under the session's stream folder, named for
    ``source_dir``; calling again resumes and processes only new files.
    """
    tag = jobs.run_tag("daily_billing", source_dir, daily_billing.STATE_LAYOUT)
    state = f"{state_root(spark)}/daily_billing/{tag}"
    return run_daily_billing(
        spark, StreamSource.of_table(spark, source_dir, "laskut"), StreamSource.of_table(spark, source_dir, "kaynnit"), state
    )


def streaming_chat_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """chat_weekly with billing and result rows read as streams; visits and doctors as tables."""
    w = params.CHAT_WINDOW
    tag = jobs.run_tag("chat_weekly", source_dir, w.min_day, w.upper, chat_stream.STATE_LAYOUT)
    state = f"{state_root(spark)}/chat_weekly/{tag}"
    streams = {t: StreamSource.of_table(spark, source_dir, t) for t in CHAT_STREAM_TABLES}
    return run_chat_weekly(spark, streams, source_dir, state)


def streaming_source_landing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing and result rows landed from streams in tables split by year: rows, euros and files of each year.

    The tables live under the session's stream folder, named for ``source_dir``; calling again lands only new files.
    """
    state = f"{state_root(spark)}/landing/{jobs.run_tag('landing', source_dir)}"
    return source_landing.land_sources(spark, {t: StreamSource.of_table(spark, source_dir, t) for t in source_landing.TABLES}, state)
