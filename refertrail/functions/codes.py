"""Code comparison rules and classifiers.

Codes arrive padded with blanks, sometimes with no-break spaces (U+00A0), and
in mixed case. Two comparison rules are used:

* ``trimmed`` ignores trailing ASCII blanks only, as a padded CHAR comparison does;
* ``normal_form`` also treats U+00A0 as a blank and folds case.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from refertrail import params


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Value with trailing ASCII blanks removed."""
    return F.rtrim(_col(c))


def normal_form(c: Column | str) -> Column:
    """U+00A0 as blank, trailing blanks removed, lower case; NULL stays NULL."""
    return F.lower(F.rtrim(F.translate(_col(c), "\u00a0", " ")))


def is_blank(c: Column | str) -> Column:
    """True for an empty or blanks-only value, NULL for NULL."""
    return trimmed(c) == F.lit("")


def not_in_trimmed(c: Column | str, values: Iterable[str]) -> Column:
    """``c NOT IN values`` ignoring trailing blanks; NULL input gives NULL, so the row drops."""
    return ~trimmed(c).isin(list(values))


def in_trimmed(c: Column | str, values: Iterable[str]) -> Column:
    return trimmed(c).isin(list(values))


def chat_visit_type(c: Column | str) -> Column:
    """Visit type is chat, ignoring case and trailing blanks."""
    return F.upper(trimmed(c)) == F.lit("CHAT")


def covid_result_class(tns: Column | str) -> Column:
    """'Covid' when the result code is a covid test code, else 'Muu' (also for NULL)."""
    return F.when(in_trimmed(tns, params.COVID_RESULT_CODES), F.lit("Covid")).otherwise(F.lit("Muu"))


def payer_class(tns: Column | str) -> Column:
    """'muu' for other payers T/V/Y, 'itse' for self-paying P, 'tuntematon' otherwise."""
    c = _col(tns)
    return (
        F.when(c.isin(list(params.OTHER_PAYER_CODES)), F.lit("muu"))
        .when(c.isin(list(params.SELF_PAYER_CODES)), F.lit("itse"))
        .otherwise(F.lit("tuntematon"))
    )


def real_patient(ht: Column | str) -> Column:
    """Patient id is not one of the sentinel ids (blank ids pass)."""
    c = _col(ht)
    return (c != F.lit(params.SENTINEL_PATIENTS[0])) & (c != F.lit(params.SENTINEL_PATIENTS[1]))


def known_patient(ht: Column | str) -> Column:
    """Patient id is neither a sentinel nor blank."""
    return real_patient(ht) & ~is_blank(ht)


def matches_any(c: Column | str, patterns: Iterable[str]) -> Column:
    """Case-insensitive LIKE against any pattern; NULL never matches."""
    col = _col(c)
    out = None
    for p in patterns:
        cond = col.ilike(p)
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False))
