"""Whole jobs: outputs equal the reports, reruns replace, bad sources stop the run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from refertrail import params
from refertrail.operators import imaging, rollups
from refertrail.plans import jobs, reports
from refertrail.plans.pipelines import LoadPipeline
from refertrail.sources.tables import SourceSchemaError, Sources
from tests.oracle import multiset


def _same(a, b):
    assert a.columns == b.columns
    assert [f.dataType for f in a.schema.fields] == [f.dataType for f in b.schema.fields]
    assert multiset(a.collect()) == multiset(b.collect())


def _run_dir(root, job):
    base = os.path.join(root, job)
    (run,) = os.listdir(base)
    return os.path.join(base, run)


def _years(df):
    return sorted(r.vuosi for r in df.select("vuosi").distinct().collect())


def test_chat_job_writes_four_tables_equal_to_reports(spark, small_dir, scratch_dir):
    got = jobs.chat_referral_weekly_job(spark, small_dir, scratch_dir)
    _same(got, reports.chat_weekly(spark, small_dir))
    run = _run_dir(scratch_dir, "chat_referral_weekly")
    for name in jobs.CHAT_OUTPUTS:
        _same(spark.read.parquet(os.path.join(run, name)), getattr(reports, name)(spark, small_dir))


def test_chat_job_rerun_gives_identical_tables(spark, small_dir, scratch_dir):
    first = multiset(jobs.chat_referral_weekly_job(spark, small_dir, scratch_dir).collect())
    second = multiset(jobs.chat_referral_weekly_job(spark, small_dir, scratch_dir).collect())
    assert first == second
    run = _run_dir(scratch_dir, "chat_referral_weekly")
    assert multiset(spark.read.parquet(os.path.join(run, "chat_weekly_used")).collect()) == multiset(
        reports.chat_weekly_used(spark, small_dir).collect()
    )


def test_chat_job_monday_weeks(spark, small_dir, scratch_dir):
    got = jobs.chat_referral_weekly_job(spark, small_dir, scratch_dir, week_start=params.MONDAY)
    _same(got, reports.chat_weekly_monday(spark, small_dir))


def test_lab_load_equals_rollups_and_rerun_is_identical(spark, small_dir, scratch_dir):
    got = jobs.lab_referral_load_job(spark, small_dir, scratch_dir)
    _same(got, reports.lab_rollup_used(spark, small_dir))
    run = _run_dir(scratch_dir, "lab_referral_load")
    unused = spark.read.parquet(os.path.join(run, "lab_rollup_unused")).select(*got.columns)
    _same(unused, reports.lab_rollup_unused(spark, small_dir))
    first = multiset(got.collect())
    # The returned frame scans the written files, so it is read before the rerun replaces them.
    again = jobs.lab_referral_load_job(spark, small_dir, scratch_dir)
    assert multiset(again.collect()) == first
    assert multiset(spark.read.parquet(os.path.join(run, "lab_rollup_used")).select(*got.columns).collect()) == first


def test_lab_load_for_earlier_day_replaces_only_the_years_it_covers(spark, small_dir, scratch_dir):
    jobs.lab_referral_load_job(spark, small_dir, scratch_dir)
    run = _run_dir(scratch_dir, "lab_referral_load")
    before = spark.read.parquet(os.path.join(run, "lab_rollup_used"))
    before_rows = multiset(before.collect())
    years_before = _years(before)
    assert 2023 in years_before
    part = jobs.lab_referral_load_job(spark, small_dir, scratch_dir, as_of=params.day_number(dt.date(2021, 12, 31)))
    assert _years(part) == [y for y in years_before if y <= 2021]
    after = spark.read.parquet(os.path.join(run, "lab_rollup_used"))
    assert _years(after) == years_before
    assert multiset(after.where("vuosi > 2021").collect()) == multiset(before.where("vuosi > 2021").collect())
    # Running to today again restores exactly the first table.
    jobs.lab_referral_load_job(spark, small_dir, scratch_dir)
    assert multiset(spark.read.parquet(os.path.join(run, "lab_rollup_used")).collect()) == before_rows


def test_imaging_load_equals_rollup_for_both_day_owners(spark, small_dir, scratch_dir):
    _same(jobs.imaging_referral_load_job(spark, small_dir, scratch_dir), reports.imaging_rollup(spark, small_dir))
    study = jobs.imaging_referral_load_job(spark, small_dir, scratch_dir, day_owner=imaging.STUDY_DAY)
    p = LoadPipeline(Sources(spark, small_dir), imaging_day_owner=imaging.STUDY_DAY)
    _same(study, rollups.imaging_rollup(p.imaging_attribution))


def _sources_with_bad_tulos(spark, small_dir, folder, tulos):
    os.makedirs(folder)
    for t in ("aika", "laskut", "kaynnit", "eres_vrk_toimikortti"):
        os.symlink(os.path.join(small_dir, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    tulos.write.parquet(os.path.join(folder, "tulos.parquet"))
    return folder


def test_job_rejects_missing_column(spark, small_dir, scratch_dir):
    tulos = spark.read.parquet(os.path.join(small_dir, "tulos.parquet")).drop("l_pvm")
    src = _sources_with_bad_tulos(spark, small_dir, os.path.join(scratch_dir, "src"), tulos)
    with pytest.raises(SourceSchemaError, match=r"tulos\.l_pvm \(missing\)"):
        jobs.chat_referral_weekly_job(spark, src, os.path.join(scratch_dir, "out"))
    assert not os.path.exists(os.path.join(scratch_dir, "out"))


def test_job_rejects_mistyped_column(spark, small_dir, scratch_dir):
    tulos = spark.read.parquet(os.path.join(small_dir, "tulos.parquet")).withColumn("l_pvm", F.col("l_pvm").cast("string"))
    src = _sources_with_bad_tulos(spark, small_dir, os.path.join(scratch_dir, "src"), tulos)
    with pytest.raises(SourceSchemaError, match=r"tulos\.l_pvm \(mistyped\)"):
        jobs.chat_referral_weekly_job(spark, src, os.path.join(scratch_dir, "out"))
