"""Hand-computed results on tiny tables that the test writes itself.

The rows are made up for the test. Day 80800 is Saturday 2022-03-19, in week
12 of 2022 under the Sunday rule (1 January 2022 was a Saturday).

What the chat rows exercise:

* doctor D1 has two qualifying register rows, so D1's visit appears twice;
* D3 is not eligible and the sentinel patient is not a patient: both dropped;
* referral 900 is dated the day after visit 1 (paired), referral 901 two days
  after (not paired); 900 has two component rows that collapse to one;
* referral 902 has no lahete, so its pair is neither used nor unused;
* result 903 is a measurement code and 904 a covid test: both left out;
* the invoice of the lab line is not the visit doctor's, and still prices the
  referral: doctors are not compared.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from refertrail.plans import reports
from refertrail.sources.tables import SCHEMAS


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.LongType):
        return pa.int64()
    return pa.decimal128(t.precision, t.scale)


def _write(folder: str, table: str, rows: list[tuple]) -> None:
    cols = SCHEMAS[table]
    schema = pa.schema([(name, _arrow_type(t)) for name, t in cols])
    data = {name: [r[i] for r in rows] for i, (name, _) in enumerate(cols)}
    pq.write_table(pa.table(data, schema=schema), os.path.join(folder, f"{table}.parquet"))


def _d(x: str) -> Decimal:
    return Decimal(x)


@pytest.fixture(scope="module")
def chat_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden-chat"))
    tables = {t: [] for t in SCHEMAS}
    tables["eres_vrk_toimikortti"] = [
        ("D1", "Työterveyshuolto"), ("D1", "Yleislääketiede"), ("D2", "yleislääkäri"), ("D3", "Kirurgia"),
    ]
    tables["aika"] = [
        (1, "D2", "P1", 80800, "E1", "CHAT"),
        (2, "D1", "P2", 80800, "E1", "chat "),
        (3, "D3", "P1", 80800, "E1", "CHAT"),
        (4, "D2", "999999-9999", 80800, "E1", "CHAT"),
        (5, "D2", "P3", 80800, "E1", "PUH"),
    ]
    tables["laskut"] = [
        ("D2", "D2", 100, "P1", 80800, "K1", _d("1.00"), _d("50.00"), _d("50.00"), 0),
        ("LABX", "D2", 101, "P1", 80801, "L1", _d("1.00"), _d("30.00"), _d("30.00"), 0),
        ("D1", "D1", 200, "P2", 80800, "K1", _d("1.00"), _d("40.00"), _d("40.00"), 0),
    ]
    tables["tulos"] = [
        (900, "D2", "P1", 80801, 80801, "V", "T1", "HEMAT"),
        (900, "D2", "P1", 80801, 80801, "V", "T2", "HEMAT"),
        (901, "D2", "P1", 80802, 80802, "L", "T1", "HEMAT"),
        (902, "D1", "P2", 80800, 80800, None, "T1", "HEMAT"),
        (903, "D2", "P1", 80800, 80800, "V", "BMI", "MITTAUS"),
        (904, "D2", "P1", 80800, 80800, "V", "X9", "COVID-19"),
    ]
    for t, rows in tables.items():
        _write(folder, t, rows)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_chat_attribution_by_hand(spark, chat_dir):
    want = [
        ("E1", 80800, "CHAT", "V", 1, 1, _d("50.00"), _d("30.00"), _d("80.00"), 1, 900),
        ("E1", 80800, "chat ", None, 0, 1, _d("40.00"), _d("40.00"), _d("80.00"), 2, 902),
        ("E1", 80800, "chat ", None, 0, 1, _d("40.00"), _d("40.00"), _d("80.00"), 2, 902),
    ]
    assert _rows(reports.chat_attribution(spark, chat_dir)) == sorted(want, key=repr)
    assert _rows(reports.chat_attribution_used(spark, chat_dir)) == [want[0]]
    assert _rows(reports.chat_attribution_unused(spark, chat_dir)) == []


def test_chat_weekly_by_hand(spark, chat_dir):
    want = [
        ("CHAT", 2022, 12, _d("50.00"), _d("30.00"), _d("80.00"), 1, 1, 1),
        ("chat ", 2022, 12, _d("80.00"), _d("80.00"), _d("160.00"), 1, 2, 0),
    ]
    assert _rows(reports.chat_weekly(spark, chat_dir)) == sorted(want, key=repr)
    once = [("CHAT", 2022, 12, _d("50.00"), _d("30.00"), 1), ("chat ", 2022, 12, _d("40.00"), _d("40.00"), 1)]
    assert _rows(reports.chat_weekly_once_per_visit(spark, chat_dir)) == sorted(once, key=repr)


def test_measurement_codes_by_hand(spark, chat_dir):
    assert _rows(reports.non_billable_codes(spark, chat_dir)) == [("bmi",)]
    assert sorted(r.ptr for r in reports.billable_results(spark, chat_dir).collect()) == [900, 900, 901, 902]


@pytest.fixture(scope="module")
def imaging_dir(tmp_path_factory):
    """Imaging reports and studies, made up for the test.

    G1 has one performed and one unperformed study (CT stays unused). G2's only
    study was performed, so G2 has no unperformed study and survives with no
    modality group. G3's unperformed RTG study is answered by a performed RTG
    study of G4 (same patient, doctor and referral day); G4 itself survives
    like G2. G5's referrer is excluded and G6 has no report day.
    """
    folder = str(tmp_path_factory.mktemp("golden-imaging"))
    tables = {t: [] for t in SCHEMAS}
    tables["palkkiot"] = [("S1", "RTG"), ("S2", "CT")]
    tables["lausunto"] = [
        ("G1", "R1", "P1", 80800, 80805),
        ("G2", "R1", "P2", 80800, 80806),
        ("G3", "R2", "P3", 80800, 80807),
        ("G4", "R2", "P3", 80800, 80808),
        ("G5", "*", "P4", 80800, 80809),
        ("G6", "R3", "P5", 80800, None),
    ]
    tables["rad_tutkimus"] = [
        ("G1", "S1", 80803), ("G1", "S2", 0),
        ("G2", "S1", 80804),
        ("G3", "S1", 0),
        ("G4", "S1", 80802),
        ("G5", "S2", 0),
        ("G6", "S2", 0),
    ]
    for t, rows in tables.items():
        _write(folder, t, rows)
    return folder


def test_unused_imaging_referrals_by_hand(spark, imaging_dir):
    want = [
        ("R1", "P1", None, "P1 | 80800", "CT", None, 80800, "L"),
        ("R1", "P2", None, "P2 | 80800", None, None, 80800, "L"),
        ("R2", "P3", None, "P3 | 80800", None, None, 80800, "L"),
    ]
    assert _rows(reports.unused_imaging_referrals(spark, imaging_dir)) == sorted(want, key=repr)


def test_unused_imaging_study_day_owner_by_hand(spark, imaging_dir):
    want = [
        ("R1", "P1", None, "P1 | 80800", "CT", None, 80800, "L"),
        ("R3", "P5", None, "P5 | 80800", "CT", None, 80800, "L"),
    ]
    assert _rows(reports.unused_imaging_study_day_owner(spark, imaging_dir)) == sorted(want, key=repr)
