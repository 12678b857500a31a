"""Visits with value, diagnosis and referrals, worked out by hand on tiny tables made up for the test.

Patient P1's visit on day 80800 is billed: 2 x 50 and one hour at 60, so 160
euros. Its invoice was paid by two payers. A lab test (30 euros) and a CT (90
euros) were referred and billed that day. P2's visit is not billed, so its
diagnosis does not count; its lab referral and its MRI were never used.
"""

from __future__ import annotations

import os
import shutil
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from refertrail.plans import jobs, reports
from refertrail.sources.tables import SCHEMAS
from tests.oracle import multiset
from tests.test_golden import _write

TABLES = {
    "palkkiot": [("K1", "VAST"), ("L1", "LAB"), ("C1", "CT"), ("C2", "MRI")],
    "aika": [(1, "D1", "P1", 80800, "E1", "VAST"), (2, "D1", "P2", 80800, "E1", "VAST"), (3, "D1", "999999-9999", 80800, "E1", "VAST")],
    "laskut": [
        ("D1", "D1", 100, "P1", 80800, "K1", D("2.00"), D("50.00"), D("80.00"), 0),
        ("D1", "D1", 100, "P1", 80800, "K1", D("1.00"), D("60.00"), D("60.00"), 360001),
        ("LX", "D1", 101, "P1", 80800, "L1", D("1.00"), D("30.00"), D("30.00"), 0),
        ("RX", "D1", 102, "P1", 80800, "C1", D("1.00"), D("90.00"), D("90.00"), 0),
    ],
    "maksut": [(100, "T", 80805), (100, "P", 80806)],
    "kertomusdiagnoosit": [("P1", 80800, "D1", "J06.9x"), ("P2", 80800, "D1", "M54.5")],
    "tulos": [(900, "D1", "P1", 80800, 80800, "V", "T1", "HEMAT"), (901, "D1", "P2", 80801, 80800, "L", "T2", "HEMAT")],
    "lausunto": [("G1", "D1", "P1", 80800, 80800), ("G2", "D1", "P2", 80800, 80801)],
    "rad_tutkimus": [("G1", "C1", 80800), ("G2", "C2", 0), ("G2", None, 0)],
}


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clinic"))
    for table in SCHEMAS:
        _write(folder, table, TABLES.get(table, []))
    return folder


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_visits_with_value_and_diagnosis(spark, clinic):
    got = rows(reports.visits_with_diagnosis(spark, clinic), "ptr", "summa", "nro", "dg_ryhma", "kaynti")
    assert got == [(1, D("160.00"), 100, "J06.9", "P1 | 80800"), (2, None, None, None, "P2 | 80800")]


SUMS = ("ptr", "lahete_tehty", "lahete_kaytetty", "kaynti_summa", "lahetteen_summa", "summa", "maksaja")


def test_lab_referrals_of_visits(spark, clinic):
    assert rows(reports.lab_attribution_used(spark, clinic), *SUMS) == [
        (1, 1, 1, D(160), D(30), D(190), "P"), (1, 1, 1, D(160), D(30), D(190), "T"), (2, 0, 0, D(0), D(0), D(0), None)]
    assert rows(reports.lab_attribution_unused(spark, clinic), *SUMS) == [
        (1, 0, 0, D(160), D(0), D(160), None), (2, 1, 0, D(0), D(0), D(0), None)]
    got = rows(reports.lab_rollup_used(spark, clinic), "vuosi", "viikko", "kokonais_summa", "kayntien_lkm", "maksaja")
    assert got == [(2022, 12, D(0), 1, None), (2022, 12, D(190), 1, "P"), (2022, 12, D(190), 1, "T")]
    assert rows(reports.lab_rollup_unused(spark, clinic), "vuosi", "kayntien_lkm", "lahete_tehty") == [(2022, 1, 1)]


def test_imaging_referrals_of_visits(spark, clinic):
    assert rows(reports.used_imaging_referrals(spark, clinic), "ht", "tunnus", "summa", "kuvlah_pvm") == [("P1", "CT", D(90), 80800)]
    assert rows(reports.unused_imaging_referrals(spark, clinic), "ht", "tunnus") == [("P1", None), ("P2", "MRI"), ("P2", None)]
    assert rows(reports.unused_imaging_study_day_owner(spark, clinic), "ht", "tunnus") == [("P2", "MRI"), ("P2", None)]
    got = rows(reports.imaging_attribution(spark, clinic), *SUMS)
    assert (1, 1, 1, D(160), D(90), D(250), "T") in got and (2, 1, 0, D(0), D(0), D(0), None) in got


def test_loads_clear_years_that_lost_their_rows(spark, clinic, scratch_dir):
    folder, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    shutil.copytree(clinic, folder)
    _write(folder, "aika", [*TABLES["aika"], (9, "D1", "P1", 80000, "E1", "VAST")])
    for job, report in ((jobs.lab_referral_load_job, reports.lab_rollup_used), (jobs.imaging_referral_load_job, reports.imaging_rollup)):
        assert {r.vuosi for r in job(spark, folder, out).collect()} == {2020, 2022}
    _write(folder, "aika", TABLES["aika"])
    for job, report in ((jobs.lab_referral_load_job, reports.lab_rollup_used), (jobs.imaging_referral_load_job, reports.imaging_rollup)):
        assert multiset(job(spark, folder, out).collect()) == multiset(report(spark, folder).collect())


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "parts")
    for table in SCHEMAS:
        os.makedirs(os.path.join(folder, f"{table}.parquet"))
        rows_ = pq.read_table(os.path.join(small_dir, f"{table}.parquet"))
        half = rows_.num_rows // 2
        for i, part in enumerate((rows_.slice(0, half), rows_.slice(half))):
            pq.write_table(part, os.path.join(folder, f"{table}.parquet", f"part-{i}.parquet"))
    want = multiset(reports.chat_weekly(spark, small_dir).collect())
    assert want and multiset(reports.streaming_chat_weekly(spark, folder).collect()) == want
    daily = multiset(reports.streaming_daily_billing(spark, folder).collect())
    assert daily and daily == multiset(reports.streaming_daily_billing(spark, small_dir).collect())
    with pytest.raises(FileNotFoundError):
        reports.streaming_daily_billing(spark, os.path.join(scratch_dir, "nowhere"))
