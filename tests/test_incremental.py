"""Incremental loads equal clean runs, whatever changes in the sources. The changes are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from refertrail.functions import days
from refertrail.plans import incremental, reports
from refertrail.sources.tables import Sources
from tests.oracle import multiset


def stored_files(out: str) -> dict[str, set[str]]:
    """Data files of each rollup and year."""
    found: dict[str, set[str]] = {}
    for folder, _, files in os.walk(out):
        if "vuosi=" in folder:
            found["/".join(folder.split("/")[-2:])] = {f for f in files if f.endswith(".parquet")}
    return found


def equal_to_clean_run(spark, small_dir, out, frames) -> None:
    (run,) = os.listdir(os.path.join(out, "incremental_referral_load"))
    clean = incremental.LoadPipeline(Sources(spark, small_dir, frames))
    for name in incremental.DEPENDS_ON:
        want = incremental._rollup(name, clean)
        got = spark.read.parquet(os.path.join(out, "incremental_referral_load", run, name)).select(*want.columns)
        assert multiset(got.collect()) == multiset(want.collect()), name


def test_only_changed_years_are_rewritten(spark, small_dir, scratch_dir):
    src = Sources(spark, small_dir)
    year = days.year_of("pvm")
    twice = lambda t, which: src.table(t).union(src.table(t).where(which))
    studies = src.table("rad_tutkimus")
    done = studies.where("kuv_pvm > 0").agg(F.min("kuv_pvm")).first()[0]
    steps = [
        ({}, None),
        ({}, set()),
        ({"laskut": twice("laskut", year == 2021), "tulos": src.table("tulos").where(days.year_of("l_pvm") != 2023)}, {2021, 2022, 2023, 2024}),
        ({"maksut": src.table("maksut").where(F.col("tns") != "P"), "rad_tutkimus": studies.where(F.col("kuv_pvm") != done),
          "aika": src.table("aika").where(year != 2020)}, None),
        ({"palkkiot": src.table("palkkiot").where(F.col("tunnus") != "LAB")}, None),
    ]
    files: dict = {}
    for frames, may_change in steps:
        got = incremental.incremental_referral_load_job(Sources(spark, small_dir, frames), scratch_dir).collect()
        rewritten = {(r.rollup, r.vuosi) for r in got if r.rewritten}
        assert may_change is None or {y for _, y in rewritten} <= may_change
        now = stored_files(scratch_dir)
        for r in got:
            k = f"{r.rollup}/vuosi={r.vuosi}"
            assert not files or (now[k] != files.get(k)) == r.rewritten
        files = now
        equal_to_clean_run(spark, small_dir, scratch_dir, frames)


def test_a_run_after_a_stop_repairs_the_tables(spark, small_dir, scratch_dir, monkeypatch):
    src = Sources(spark, small_dir)
    incremental.incremental_referral_load_job(src, scratch_dir)
    fewer = {"laskut": src.table("laskut").where("lkm > 0")}
    with monkeypatch.context() as m:
        def stop(*_):
            raise KeyboardInterrupt
        m.setattr(incremental, "_rollup", lambda name, p, plain=incremental._rollup: stop() if name == "imaging_rollup" else plain(name, p))
        with pytest.raises(KeyboardInterrupt):
            incremental.incremental_referral_load_job(Sources(spark, small_dir, fewer), scratch_dir)
    # The sources are as before the stopped run, whose first tables are not.
    incremental.incremental_referral_load_job(src, scratch_dir)
    equal_to_clean_run(spark, small_dir, scratch_dir, {})
    assert multiset(reports.lab_rollup_used(spark, small_dir).collect())
