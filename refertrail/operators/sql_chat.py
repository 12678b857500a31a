"""Reference SQL (DuckDB) for the chat analysis, over tables registered under their names.

Tests compare the DataFrame code with it. Window: calendar year 2022 (day numbers 80723..81087).
"""

from __future__ import annotations

from refertrail import params
from refertrail.functions.sql_text import lit_list, norm

LO, HI = params.CHAT_WINDOW.min_day, params.CHAT_WINDOW.max_day

_CTES = f"""
WITH eligible AS (
    SELECT hlo, erikoisala FROM eres_vrk_toimikortti
    WHERE erikoisala ILIKE '%työterv%' OR erikoisala ILIKE '%yleislä%'
),
vbt AS (
    SELECT lkri, nro, ht, pvm, SUM(m_mk) AS summa FROM laskut
    WHERE pvm BETWEEN {LO} AND {HI} GROUP BY lkri, nro, ht, pvm
    UNION ALL
    SELECT hlo AS lkri, nro, ht, pvm, SUM(m_mk) AS summa FROM kaynnit
    WHERE pvm BETWEEN {LO} AND {HI} GROUP BY hlo, nro, ht, pvm
),
rbt AS (
    SELECT l_hlo AS lkri, nro, ht, pvm, SUM(m_mk) AS summa FROM laskut
    WHERE pvm BETWEEN {LO} AND {HI} GROUP BY l_hlo, nro, ht, pvm
    UNION ALL
    SELECT l_hlo AS lkri, nro, ht, pvm, SUM(m_mk) AS summa FROM kaynnit
    WHERE pvm BETWEEN {LO} AND {HI} GROUP BY l_hlo, nro, ht, pvm
),
nbc AS (
    SELECT DISTINCT {norm('tns')} AS tns_norm FROM tulos
    WHERE tns IS NOT NULL AND ({norm('tns')} IN ({lit_list(params.NON_BILLABLE_TEST_CODES)})
                               OR {norm('ryhma')} IN ({lit_list(params.NON_BILLABLE_TEST_GROUPS)}))
),
billable AS (
    SELECT t.* FROM tulos t
    WHERE t.pvm BETWEEN {LO} AND {HI} AND NOT (t.ryhma ILIKE '%covid%')
      AND NOT EXISTS (SELECT 1 FROM nbc WHERE nbc.tns_norm = {norm('t.tns')})
)
"""

ELIGIBLE_DOCTORS_SQL = _CTES + "SELECT hlo, erikoisala FROM eligible"
VISIT_BILLING_TOTALS_SQL = _CTES + "SELECT lkri, nro, ht, pvm, summa FROM vbt"
REFERRAL_BILLING_TOTALS_SQL = _CTES + "SELECT lkri, nro, ht, pvm, summa FROM rbt"
NON_BILLABLE_CODES_SQL = _CTES + "SELECT tns_norm FROM nbc"
BILLABLE_RESULTS_SQL = _CTES + "SELECT ptr, hlo, ht, pvm, l_pvm, lahete, tns, ryhma FROM billable"
