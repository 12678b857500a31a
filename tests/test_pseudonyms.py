"""Copies of the sources with pseudonyms. The secrets are made up for the test."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from refertrail.plans import jobs, reports
from refertrail.sources import pseudonyms
from refertrail.sources.tables import SCHEMAS
from tests.oracle import multiset

SECRET = "made up, long enough"


def test_other_reports_give_the_same_figures(spark, odd_dir, scratch_dir):
    copy = os.path.join(scratch_dir, "copy")
    for _ in range(2):  # a rerun replaces the copy
        visits = jobs.pseudonymised_sources_job(spark, odd_dir, copy, SECRET).collect()
    for table in set(SCHEMAS) - set(pseudonyms.PATIENT_TABLES):
        os.symlink(os.path.join(odd_dir, f"{table}.parquet"), os.path.join(copy, f"{table}.parquet"))
    for report in (reports.chat_weekly, reports.lab_rollup_used, reports.episode_value_by_start, reports.source_quality_profile):
        assert multiset(report(spark, copy).collect()) == multiset(report(spark, odd_dir).collect())
    old = {r.ptr: r.ht for r in spark.read.parquet(f"{odd_dir}/aika.parquet").collect()}
    assert {r.ptr for r in visits} == set(old)
    named = {(old[r.ptr], r.ht) for r in visits}
    assert len({a for a, _ in named}) == len({b for _, b in named}) == len(named)
    for before, after in named:
        kept = before is None or not before.strip(" ") or before in ("999999-9999", "YRITYSAIKA")
        assert after == before if kept else before not in after


def test_pseudonyms_of_any_id():
    one, other = pseudonyms.pseudonym_of(SECRET), pseudonyms.pseudonym_of(SECRET + "!")
    ids = [*"0123456789abcdef", "a ", "A", " a", "010190-123A", "010190-123a", "é", "x" * 1000]
    assert len({one(i) for i in ids}) == len(ids) and not any(i in one(i) for i in ids)
    assert all(one(i) != other(i) and one(i) == pseudonyms.pseudonym_of(SECRET)(i) for i in ids)
    with pytest.raises(ValueError):
        pseudonyms.pseudonym_of("short")


RUN = """
import sys
from refertrail.plans import jobs
from refertrail.session import build_session
folder, source, secret = sys.argv[1], sys.argv[2], sys.stdin.read()
spark = build_session("pseudonyms", master="local[2]", conf={
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": folder, "spark.eventLog.compress": "false", "spark.sql.warehouse.dir": folder + "/warehouse"})
jobs.pseudonymised_sources_job(spark, source, folder + "/copy", secret).explain("extended")
spark.stop()
"""


def test_the_secret_is_in_no_file_and_no_plan(small_dir, scratch_dir):
    """Runs the job in a session of its own, as the event log is a setting of the whole session."""
    ended = subprocess.run([sys.executable, "-c", RUN, scratch_dir, small_dir], input=SECRET.encode(), capture_output=True, check=True,
                           env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    texts = [ended.stdout, ended.stderr]
    for folder, _, files in os.walk(scratch_dir):
        for name in files:
            with open(os.path.join(folder, name), "rb") as f:
                texts.append(f.read())
    assert any(b"SparkListenerJobEnd" in t for t in texts) and not any(SECRET.encode() in t for t in texts)
