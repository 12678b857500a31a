"""DuckDB SQL text for the same rules as the Column expressions in this package.

These build the reference SQL that tests run over the same Parquet tables to
check each Spark query independently.
"""

from __future__ import annotations

from collections.abc import Iterable

from refertrail import params


def lit_list(values: Iterable[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def day_date(c: str) -> str:
    return f"(DATE '1800-12-28' + CAST({c} AS INTEGER))"


def year(c: str) -> str:
    return f"CAST(year({day_date(c)}) AS INTEGER)"


def month(c: str) -> str:
    return f"CAST(month({day_date(c)}) AS INTEGER)"


def week(c: str, week_start: str = params.SUNDAY) -> str:
    d = day_date(c)
    jan1 = f"date_trunc('year', {d})"
    offset = f"dayofweek({jan1})" if week_start == params.SUNDAY else f"(isodow({jan1}) - 1)"
    return f"CAST((dayofyear({d}) - 1 + {offset}) // 7 + 1 AS INTEGER)"


def norm(c: str) -> str:
    return f"lower(rtrim(replace({c}, chr(160), ' '), ' '))"


def hours(aika: str) -> str:
    """decimal(9,5) hours, rounded half away from zero with exact integer arithmetic."""
    a = f"coalesce({aika}, 0)"
    pos = f"((10 * CAST({a} - 1 AS BIGINT) + 18) // 36)"
    neg = f"(-((10 * CAST(-({a} + 1) AS BIGINT) + 18) // 36))"
    return (
        f"(CASE WHEN {a} > 0 THEN CAST(CAST({pos} AS DECIMAL(18,0)) * CAST(0.00001 AS DECIMAL(6,5)) AS DECIMAL(9,5)) "
        f"WHEN {a} < 0 THEN CAST(CAST({neg} AS DECIMAL(18,0)) * CAST(0.00001 AS DECIMAL(6,5)) AS DECIMAL(9,5)) END)"
    )


def line_value(aika: str, lkm: str, hinta: str) -> str:
    return f"CAST(coalesce({hours(aika)}, CAST({lkm} AS DECIMAL(13,5))) * {hinta} AS DECIMAL(8,2))"
