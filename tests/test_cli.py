"""The command line writes a report once and refuses to overwrite an existing folder."""

from __future__ import annotations

import os
import subprocess
import sys

from refertrail.plans import reports
from tests.oracle import multiset

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": ROOT}
    return subprocess.run(
        [sys.executable, "-m", "refertrail", *args], cwd=ROOT, env=env, capture_output=True, text=True, timeout=600
    )


def test_report_command_writes_the_report(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "chat_weekly_used_value")
    done = _run("report", "chat_weekly_used_value", "--sources", small_dir, "--output", out)
    assert done.returncode == 0, done.stderr[-2000:]
    got = spark.read.parquet(out)
    assert multiset(got.collect()) == multiset(reports.chat_weekly_used_value(spark, small_dir).collect())

    again = _run("report", "chat_weekly_used_value", "--sources", small_dir, "--output", out)
    assert again.returncode != 0
