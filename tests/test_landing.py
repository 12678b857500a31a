"""Landed tables: few files, whole batches, nothing lost or doubled. The rows are made up for the test."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from refertrail.streaming import landing
from refertrail.streaming.landing import LandedTable
from refertrail.streaming.source_landing import land_sources
from refertrail.streaming.sources import StreamSource
from tests.oracle import multiset

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("text", T.StringType())])


def batch_of(spark, i: int):
    """Three rows for each of two years and one without, which repeat in every batch but for ``n``."""
    rows = [(i * 10 + k, "same", year) for k in range(3) for year in (2021, 2022, None)]
    return spark.createDataFrame(rows, "n long, text string, vuosi int"), rows


def data_files(root: str) -> list[str]:
    return [os.path.join(d, f) for d, _, files in os.walk(os.path.join(root, "data")) for f in files if f.endswith(".parquet")]


def test_files_stay_few_over_many_batches(spark, scratch_dir):
    table, want = LandedTable(spark, scratch_dir, SCHEMA, "vuosi"), []
    assert table.read().count() == 0
    for i in range(30):
        df, rows = batch_of(spark, i)
        want += rows
        table.append(df, i)
        table.append(df, i)  # a repeated batch is already there
        _, _, units = table.newest()
        for part in {u.part for u in units}:
            assert sum(u.files for u in units if u.part == part) <= landing.MANY_FILES
    assert multiset(table.read().select("n", "text", "vuosi").collect()) == multiset(want)
    assert len(data_files(scratch_dir)) == sum(u.files for u in units)
    assert len(os.listdir(os.path.join(scratch_dir, "lists"))) <= 2


def test_readers_keep_their_files_while_the_stream_merges(spark, scratch_dir):
    table = LandedTable(spark, scratch_dir, SCHEMA, "vuosi")
    for i in range(3):
        table.append(batch_of(spark, i)[0], i)
    before = multiset(table.read().collect())
    with LandedTable(spark, scratch_dir, SCHEMA, "vuosi").reading() as rows:
        for i in range(3, 25):
            table.append(batch_of(spark, i)[0], i)
        assert multiset(rows.collect()) == before
        kept = len(data_files(scratch_dir))
    table.append(batch_of(spark, 25)[0], 25)
    assert len(data_files(scratch_dir)) < kept
    assert table.read().count() == 26 * 9


@pytest.mark.parametrize("step", ["_merged", "_publish", "_delete_unused"])
def test_a_stop_loses_and_doubles_nothing(spark, scratch_dir, monkeypatch, step):
    want = []
    for i in range(12):
        table = LandedTable(spark, scratch_dir, SCHEMA, "vuosi")  # as after a restart
        df, rows = batch_of(spark, i)
        want += rows
        if i % 3 == 2:
            with monkeypatch.context() as m:
                def stop(*_):
                    raise KeyboardInterrupt
                m.setattr(LandedTable, step, stop)
                with pytest.raises(KeyboardInterrupt):
                    table.append(df, i)
        table.append(df, i)
        assert multiset(table.read().select("n", "text", "vuosi").collect()) == multiset(want)


def test_sources_land_whole(spark, small_dir, scratch_dir):
    tables = {t: pq.read_table(os.path.join(small_dir, f"{t}.parquet")) for t in ("laskut", "kaynnit", "tulos")}
    tables["tulos"] = tables["tulos"].append_column("extra", pa.array(range(tables["tulos"].num_rows)))
    streams = {t: StreamSource(os.path.join(scratch_dir, "in", t)) for t in tables}
    state = os.path.join(scratch_dir, "state")
    for wave in (0, 1):
        for t, rows in tables.items():
            os.makedirs(streams[t].folder, exist_ok=True)
            for part in range(3):
                at = list(range(wave * 3 + part, rows.num_rows, 6))
                pq.write_table(rows.take(at), os.path.join(streams[t].folder, f"{wave}-{part}.parquet"))
        got = land_sources(spark, streams, state, max_files_per_trigger=1).collect()
    for t, rows in tables.items():
        of = [r for r in got if r.source == t]
        assert sum(r.rows for r in of) == rows.num_rows and max(r.files for r in of) <= landing.MANY_FILES
        assert [r.euros for r in of] == [None] * len(of) if t == "tulos" else sum(r.euros for r in of) == sum(x or 0 for x in rows["m_mk"].to_pylist())
        stored = LandedTable(spark, f"{state}/{t}", spark.read.parquet(streams[t].folder).schema, "vuosi").read()
        assert stored.columns == [*rows.column_names, "vuosi"]
        assert multiset(stored.drop("vuosi").collect()) == multiset(zip(*rows.to_pydict().values(), strict=True))
