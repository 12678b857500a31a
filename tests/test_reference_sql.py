"""Every report against its reference SQL, on the small tables and on the odd tables.

The odd tables repeat rows and keys and carry nulls, so joins that multiply
rows and filters that meet NULL are exercised on both sides.
"""

from __future__ import annotations

import pytest

from tests.oracle import diff, duck_rows, multiset
from tests.reference_cases import CASES


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, request, name, which):
    source_dir = request.getfixturevalue(which)
    report, sql = CASES[name]
    df = report(spark, source_dir)
    cols, expected = duck_rows(sql, source_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = multiset(df.collect())
    want = multiset(expected)
    assert got == want, diff(got, want)
