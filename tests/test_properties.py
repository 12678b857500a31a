"""Properties of the building blocks and brute-force checks of the approximate and schema reports."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from refertrail import params
from refertrail.functions import days
from refertrail.operators import attribution
from refertrail.plans import reports
from refertrail.plans.pipelines import JOB_TABLES, ChatPipeline
from refertrail.sources.tables import SCHEMAS, Sources
from tests.oracle import multiset

FIRST = dt.date(2015, 1, 1)
LAST = dt.date(2030, 12, 31)


def _week_brute_force(d: dt.date, start_weekday: int) -> int:
    """1 + the number of week-start days after 1 January up to and including ``d``."""
    jan1 = dt.date(d.year, 1, 1)
    return 1 + sum(1 for k in range(1, (d - jan1).days + 1) if (jan1 + dt.timedelta(k)).weekday() == start_weekday)


def test_calendar_expressions_match_brute_force(spark):
    lo, hi = params.day_number(FIRST), params.day_number(LAST)
    rows = (
        spark.range(lo, hi + 1)
        .select(F.col("id").cast("int").alias("pvm"))
        .select(
            "pvm",
            days.to_day_number(days.to_date("pvm")).alias("back"),
            days.year_of("pvm").alias("y"),
            days.month_of("pvm").alias("m"),
            days.week_of("pvm", params.SUNDAY).alias("w_sun"),
            days.week_of("pvm", params.MONDAY).alias("w_mon"),
        )
        .collect()
    )
    assert len(rows) == hi - lo + 1
    for r in rows:
        d = params.EPOCH + dt.timedelta(days=r.pvm)
        assert r.back == r.pvm
        assert (r.y, r.m) == (d.year, d.month)
        assert r.w_sun == _week_brute_force(d, 6), d
        assert r.w_mon == _week_brute_force(d, 0), d


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_band_join_equals_range_join(spark, request, which):
    p = ChatPipeline(Sources(spark, request.getfixturevalue(which)))
    v = p.billed_chat_visits.select("ptr", "ht", "pvm", F.col("summa").alias("v_summa"))
    r = p.lab_referrals_priced.select(
        F.col("ht").alias("l_ht"), F.col("pvm").alias("l_pvm"), F.col("summa").alias("l_summa"), "labr_id"
    )
    band = attribution.next_day_band_join(v, r)
    ranged = v.join(r, (v.ht == r.l_ht) & r.l_pvm.between(v.pvm, v.pvm + 1), "left")
    cols = ["ptr", "ht", "pvm", "v_summa", "l_ht", "l_pvm", "l_summa", "labr_id"]
    assert multiset(band.select(cols).collect()) == multiset(ranged.select(cols).collect())


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got.append((
                multiset(reports.chat_weekly(spark, small_dir).collect()),
                multiset(reports.lab_rollup_used(spark, small_dir).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[0] == got[1]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_chat_rows_keep_the_checklist(spark, request, which):
    source_dir = request.getfixturevalue(which)
    p = ChatPipeline(Sources(spark, source_dir))
    rows = attribution.chat_attribution(p.pairs)
    assert rows.where(F.upper(F.rtrim("laji")) != "CHAT").count() == 0
    years = {r[0] for r in rows.select(days.year_of("pvm")).distinct().collect()}
    assert years <= {2022}
    eligible = {r.hlo for r in p.eligible_doctors.collect()}
    referrers = {r.lkri for r in p.lab_referrals_priced.select("lkri").distinct().collect()}
    assert referrers <= eligible
    assert p.billable_results.where(F.lower("ryhma").contains("covid")).count() == 0


def _blank_or_sentinel(ht) -> bool:
    return ht is None or ht.rstrip(" ") == "" or ht in params.SENTINEL_PATIENTS


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_patients_monthly_within_error(spark, request, which):
    source_dir = request.getfixturevalue(which)
    aika = pq.read_table(os.path.join(source_dir, "aika.parquet"), columns=["ht", "pvm"]).to_pylist()
    exact = defaultdict(set)
    for r in aika:
        if r["pvm"] is None or _blank_or_sentinel(r["ht"]):
            continue
        d = params.EPOCH + dt.timedelta(days=r["pvm"])
        exact[(d.year, d.month)].add(r["ht"])
    got = {(r.vuosi, r.kuukausi): r.patients for r in reports.approx_patients_monthly(spark, source_dir).collect()}
    assert set(got) == set(exact)
    for k, pats in exact.items():
        assert abs(got[k] - len(pats)) <= 0.06 * len(pats), (k, got[k], len(pats))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_result_lag_median_ranks(spark, request, which):
    source_dir = request.getfixturevalue(which)
    lags = defaultdict(list)
    for r in reports.result_lag_days(spark, source_dir).collect():
        lags[r.ryhma_norm].extend([r.lag] * r.rows)
    got = {r.ryhma_norm: r for r in reports.approx_result_lag_median(spark, source_dir).collect()}
    assert set(got) == set(lags)
    for group, values in lags.items():
        values.sort()
        n = len(values)
        assert got[group].rows == n
        for p, v in ((0.5, got[group].p50), (0.9, got[group].p90)):
            want_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (group, p, v)
            gap = 0 if ranks[0] <= want_rank <= ranks[-1] else min(abs(ranks[0] - want_rank), abs(ranks[-1] - want_rank))
            assert gap <= 0.01 * n, (group, p, v, want_rank, ranks[0], ranks[-1])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_source_schema_check_counts(spark, request, which):
    source_dir = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r for r in reports.source_schema_check(spark, source_dir).collect()}
    assert set(got) == {(t, c) for t in JOB_TABLES for c, _ in SCHEMAS[t]}
    for table, cols in ((t, SCHEMAS[t]) for t in JOB_TABLES):
        data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
        stored = {name.lower(): name for name in data.column_names}
        for col, _ in cols:
            r = got[(table, col)]
            assert r.rows == data.num_rows
            assert r.present == (col in stored)
            if r.present:
                assert r.null_rows == data.column(stored[col]).null_count
            else:
                assert r.null_rows is None


def test_repeated_rows_multiply_as_documented(spark, odd_dir):
    """Repeated invoice lines are summed twice: totals equal the line sums with repeats."""
    lines = pq.read_table(os.path.join(odd_dir, "laskut.parquet"), columns=["pvm", "m_mk"]).to_pylist()
    w = params.CHAT_WINDOW
    want = sum((r["m_mk"] for r in lines if r["pvm"] is not None and w.min_day <= r["pvm"] <= w.upper
                and r["m_mk"] is not None), start=0)
    totals = reports.visit_billing_totals(spark, odd_dir)
    kaynnit = pq.read_table(os.path.join(odd_dir, "kaynnit.parquet"), columns=["pvm", "m_mk"]).to_pylist()
    want += sum((r["m_mk"] for r in kaynnit if r["pvm"] is not None and w.min_day <= r["pvm"] <= w.upper
                 and r["m_mk"] is not None), start=0)
    assert totals.agg(F.sum("summa")).first()[0] == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_unused_lab_rollup_carries_no_referral_euros(spark, request, which):
    """Unused referrals have no visit key and no euros, so their rollup counts and sums stay zero."""
    rollup = reports.lab_rollup_unused(spark, request.getfixturevalue(which))
    assert rollup.count() > 0
    assert rollup.where((F.col("lahetteen_summa") != 0) | (F.col("lab_lahetteiden_lkm") != 0)).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_used_and_unused_chat_rows_partition_the_rows_with_a_referral(spark, request, which):
    source_dir = request.getfixturevalue(which)
    every = multiset(reports.chat_attribution(spark, source_dir).where(F.col("lahete").isNotNull()).collect())
    used = multiset(reports.chat_attribution_used(spark, source_dir).collect())
    unused = multiset(reports.chat_attribution_unused(spark, source_dir).collect())
    assert used + unused == every
