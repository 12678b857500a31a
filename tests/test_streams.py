"""Streaming queries: several micro-batches, a stop and restart, late rows.

The source tables are cut into several files that arrive in two waves. The
second wave adds late rows made up for the test: credit lines for days early
in the year and a result row that puts an existing test code in a measurement
group (which makes that code non-billable everywhere). After each wave the
streamed table must equal the batch computation over every file so far.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from refertrail import params
from refertrail.operators import rollups
from refertrail.plans.pipelines import ChatPipeline
from refertrail.sources.tables import Sources
from refertrail.streaming.batches import read_batches
from refertrail.streaming.chat_weekly import CHAT_STREAM_TABLES, COVERED_WEEK_SCHEMA, run_chat_weekly
from refertrail.streaming.daily_billing import billing_lines, daily_billing, run_daily_billing
from refertrail.streaming.sources import StreamSource


def _chunks(table: pa.Table, n: int) -> list[pa.Table]:
    """Deal the rows into ``n`` files in turn, so every file spans the whole date range."""
    return [table.take(list(range(k, table.num_rows, n))) for k in range(n)]


def _late_rows(source_dir: str) -> dict[str, pa.Table]:
    laskut = pq.read_table(os.path.join(source_dir, "laskut.parquet"))
    w = params.CHAT_WINDOW
    early = laskut.filter(pc.and_(pc.greater_equal(laskut["pvm"], w.min_day),
                                  pc.less_equal(laskut["pvm"], w.min_day + 60)))
    early = early.slice(0, 40)
    credit = early.set_column(
        early.schema.get_field_index("m_mk"), "m_mk", pc.negate(early["m_mk"])
    )
    tulos = pq.read_table(os.path.join(source_dir, "tulos.parquet"))
    in_year = tulos.filter(pc.and_(pc.greater_equal(tulos["pvm"], w.min_day), pc.less_equal(tulos["pvm"], w.upper)))
    recode = in_year.slice(0, 1)
    recode = recode.set_column(recode.schema.get_field_index("ryhma"), "ryhma", pa.array(["BMIND"], pa.string()))
    recode = recode.set_column(recode.schema.get_field_index("pvm"), "pvm", pa.array([w.upper], pa.int32()))
    return {"laskut": credit, "tulos": recode}


def _arrive(folder: str, parts: list[pa.Table], start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))


def _batch_weekly(spark, static_dir: str, stream_root: str):
    frames = {t: spark.read.parquet(os.path.join(stream_root, t)) for t in CHAT_STREAM_TABLES}
    return rollups.chat_weekly(ChatPipeline(Sources(spark, static_dir, frames=frames)).pairs)


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_chat_weekly_resumes_and_takes_late_rows(spark, small_dir, scratch_dir):
    stream_root = os.path.join(scratch_dir, "in")
    state = os.path.join(scratch_dir, "state")
    tables = {t: pq.read_table(os.path.join(small_dir, f"{t}.parquet")) for t in CHAT_STREAM_TABLES}
    parts = {t: _chunks(tables[t], 4) for t in CHAT_STREAM_TABLES}
    streams = {t: StreamSource(os.path.join(stream_root, t)) for t in CHAT_STREAM_TABLES}

    for t in CHAT_STREAM_TABLES:
        _arrive(os.path.join(stream_root, t), parts[t][:2], 0)
    first = run_chat_weekly(spark, streams, small_dir, state, max_files_per_trigger=1)
    assert _sorted_rows(first) == _sorted_rows(_batch_weekly(spark, small_dir, stream_root))
    covered = read_batches(spark, os.path.join(state, "covered"), COVERED_WEEK_SCHEMA)
    assert covered.select("batch_id").distinct().count() >= 2

    before_late = _sorted_rows(first)
    late = _late_rows(small_dir)
    for t in CHAT_STREAM_TABLES:
        extra = parts[t][2:] + ([late[t]] if t in late else [])
        _arrive(os.path.join(stream_root, t), extra, 2)
    second = run_chat_weekly(spark, streams, small_dir, state, max_files_per_trigger=1)
    want = _sorted_rows(_batch_weekly(spark, small_dir, stream_root))
    assert _sorted_rows(second) == want
    assert want != before_late

    again = run_chat_weekly(spark, streams, small_dir, state, max_files_per_trigger=1)
    assert _sorted_rows(again) == want


def test_weeks_between_an_old_and_a_new_row_are_not_rewritten(spark, small_dir, scratch_dir):
    stream_root, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    streams = {t: StreamSource(os.path.join(stream_root, t)) for t in CHAT_STREAM_TABLES}
    tables = {t: pq.read_table(os.path.join(small_dir, f"{t}.parquet")) for t in CHAT_STREAM_TABLES}
    for t in CHAT_STREAM_TABLES:
        _arrive(os.path.join(stream_root, t), [tables[t]], 0)
    run_chat_weekly(spark, streams, small_dir, state)

    w = params.CHAT_WINDOW
    days = pa.array([w.min_day + 20, w.upper - 20], pa.int32())
    two = tables["laskut"].slice(0, 2)
    _arrive(os.path.join(stream_root, "laskut"), [two.set_column(two.schema.get_field_index("pvm"), "pvm", days)], 1)
    got = run_chat_weekly(spark, streams, small_dir, state)
    assert _sorted_rows(got) == _sorted_rows(_batch_weekly(spark, small_dir, stream_root))
    covered = read_batches(spark, os.path.join(state, "covered"), COVERED_WEEK_SCHEMA)
    by_batch = {r["batch_id"]: r["count"] for r in covered.groupBy("batch_id").count().collect()}
    assert by_batch[0] > 50 and 2 <= by_batch[1] <= 4


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_streaming_daily_billing_counts_each_row_once(spark, request, which, scratch_dir):
    source_dir = request.getfixturevalue(which)
    stream_root = os.path.join(scratch_dir, "in")
    state = os.path.join(scratch_dir, "state")
    tables = {t: pq.read_table(os.path.join(source_dir, f"{t}.parquet")) for t in ("laskut", "kaynnit")}
    parts = {t: _chunks(tables[t], 3) for t in tables}
    laskut, kaynnit = (StreamSource(os.path.join(stream_root, t)) for t in ("laskut", "kaynnit"))

    for t in tables:
        _arrive(os.path.join(stream_root, t), parts[t][:1], 0)
    run_daily_billing(spark, laskut, kaynnit, state, max_files_per_trigger=1)
    for t in tables:
        _arrive(os.path.join(stream_root, t), parts[t][1:], 1)
    got = run_daily_billing(spark, laskut, kaynnit, state, max_files_per_trigger=1)

    whole = daily_billing(billing_lines(
        spark.read.parquet(os.path.join(stream_root, "laskut")), spark.read.parquet(os.path.join(stream_root, "kaynnit"))
    ))
    assert _sorted_rows(got) == _sorted_rows(whole)
    assert got.agg({"lines": "sum"}).first()[0] == tables["laskut"].num_rows + tables["kaynnit"].num_rows
