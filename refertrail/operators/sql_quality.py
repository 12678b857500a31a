"""Reference SQL (DuckDB) for source-quality views and follow-up analyses."""

from __future__ import annotations

from refertrail import params
from refertrail.functions.sql_text import day_date, hours, line_value, lit_list, month, norm, week, year

_KNOWN = "ht <> '999999-9999' AND ht <> 'YRITYSAIKA' AND rtrim(ht, ' ') <> ''"
_NBC = f"""
nbc AS (
    SELECT DISTINCT {norm('tns')} AS tns_norm FROM tulos
    WHERE tns IS NOT NULL AND ({norm('tns')} IN ({lit_list(params.NON_BILLABLE_TEST_CODES)})
                               OR {norm('ryhma')} IN ({lit_list(params.NON_BILLABLE_TEST_GROUPS)}))
)"""

DAY_CALENDAR_SQL = f"""
WITH d AS (
    SELECT pvm FROM aika UNION SELECT pvm FROM laskut UNION SELECT pvm FROM kaynnit
    UNION SELECT pvm FROM tulos UNION SELECT l_pvm FROM tulos
)
SELECT pvm, {day_date('pvm')} AS paiva, {year('pvm')} AS vuosi, {month('pvm')} AS kuukausi,
       {week('pvm', params.SUNDAY)} AS viikko_su, {week('pvm', params.MONDAY)} AS viikko_ma
FROM d WHERE pvm IS NOT NULL"""

TEST_CODE_FORMS_SQL = f"""
WITH {_NBC},
p AS (SELECT DISTINCT tns, ryhma FROM tulos)
SELECT p.tns, p.ryhma, {norm('p.tns')} AS tns_norm, {norm('p.ryhma')} AS ryhma_norm,
       EXISTS (SELECT 1 FROM nbc WHERE nbc.tns_norm = {norm('p.tns')}) AS non_billable,
       coalesce({norm('p.tns')} IN ({lit_list(c.lower() for c in params.COVID_RESULT_CODES)}), false) AS covid
FROM p"""

NON_BILLABLE_CODES_SQL = f"WITH {_NBC} SELECT tns_norm FROM nbc"

PAYER_CLASS_SQL = """
SELECT nro, tns, CASE WHEN tns IN ('T', 'V', 'Y') THEN 'muu' WHEN tns = 'P' THEN 'itse' ELSE 'tuntematon' END AS maksaja
FROM maksut"""

LINE_VALUE_HOURS_SQL = f"""
SELECT nro, koodi, lkm, hinta, aika, {hours('aika')} AS tunnit, {line_value('aika', 'lkm', 'hinta')} AS arvo
FROM laskut"""

BILLING_SOURCE_OVERLAP_SQL = f"""
WITH a AS (SELECT ht, pvm, SUM(m_mk) AS laskut_euros, COUNT(DISTINCT nro) AS laskut_invoices
           FROM laskut WHERE {_KNOWN} GROUP BY 1, 2),
b AS (SELECT ht, pvm, SUM(m_mk) AS kaynnit_euros, COUNT(DISTINCT nro) AS kaynnit_invoices
      FROM kaynnit WHERE {_KNOWN} GROUP BY 1, 2)
SELECT a.ht, a.pvm, laskut_euros, kaynnit_euros, laskut_invoices, kaynnit_invoices
FROM a JOIN b ON a.ht = b.ht AND a.pvm = b.pvm"""

# A repeat is an identical full line, so every column is grouped.
REPEATED_BILLING_LINES_SQL = """
SELECT 'laskut' AS lahde, nro, ht, pvm, koodi, n AS kerrat, CAST((n - 1) * m_mk AS DECIMAL(22,2)) AS ylimaara
FROM (SELECT lkri, l_hlo, nro, ht, pvm, koodi, lkm, hinta, m_mk, aika, COUNT(*) AS n FROM laskut
      GROUP BY lkri, l_hlo, nro, ht, pvm, koodi, lkm, hinta, m_mk, aika) WHERE n >= 2
UNION ALL
SELECT 'kaynnit', nro, ht, pvm, koodi, n, CAST((n - 1) * m_mk AS DECIMAL(22,2))
FROM (SELECT hlo, l_hlo, nro, ht, pvm, koodi, mk, m_mk, COUNT(*) AS n FROM kaynnit
      GROUP BY hlo, l_hlo, nro, ht, pvm, koodi, mk, m_mk) WHERE n >= 2"""

_EXCL = "('EILÄ', '', 'WEB*', '*', 'EXT*')"


def _profile(table: str, ref: str | None, padded: bool) -> str:
    null_ref = f"COUNT(*) FILTER (WHERE {ref} IS NULL)" if ref else "CAST(NULL AS BIGINT)"
    excl = f"COUNT(*) FILTER (WHERE rtrim({ref}, ' ') IN {_EXCL})" if ref else "CAST(NULL AS BIGINT)"
    pad = "COUNT(*) FILTER (WHERE contains(tns, chr(160)))" if padded else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{table}' AS table_name, COUNT(*) AS rows, "
        f"COUNT(*) FILTER (WHERE ht IN ('999999-9999', 'YRITYSAIKA')) AS sentinel_ht, "
        f"COUNT(*) FILTER (WHERE rtrim(ht, ' ') = '') AS blank_ht, {null_ref} AS null_referrer, "
        f"{excl} AS excluded_referrer, {pad} AS padded_code FROM {table}"
    )


SOURCE_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile("aika", None, False), _profile("laskut", "l_hlo", False), _profile("kaynnit", "l_hlo", False),
    _profile("tulos", "hlo", True), _profile("lausunto", "lah_tri", False),
])

PRICE_LIST_CONFLICTS_SQL = """
WITH c AS (SELECT koodi, COUNT(*) AS listings,
                  array_to_string(list_sort(list_distinct(list(tunnus) FILTER (WHERE tunnus IS NOT NULL))), ',') AS groups
           FROM palkkiot GROUP BY koodi HAVING COUNT(*) >= 2),
l AS (SELECT koodi, COUNT(*) AS n FROM (SELECT koodi FROM laskut UNION ALL SELECT koodi FROM kaynnit) GROUP BY koodi)
SELECT c.koodi, c.listings, c.groups, coalesce(l.n, 0) AS billed_lines FROM c LEFT JOIN l ON c.koodi = l.koodi"""

DOCTORS_WITH_TWO_SPECIALTIES_SQL = """
SELECT hlo, COUNT(*) AS matches, COUNT(DISTINCT erikoisala) AS distinct_specialties
FROM eres_vrk_toimikortti WHERE erikoisala ILIKE '%työterv%' OR erikoisala ILIKE '%yleislä%'
GROUP BY hlo HAVING COUNT(*) >= 2"""

VISITS_WITHOUT_BILLING_SQL = f"""
WITH b AS (SELECT DISTINCT ht, pvm, lkri FROM laskut UNION SELECT DISTINCT ht, pvm, hlo FROM kaynnit)
SELECT {year('a.pvm')} AS vuosi, {month('a.pvm')} AS kuukausi, a.laji, COUNT(*) AS visits,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ht = a.ht AND b.pvm = a.pvm AND b.lkri = a.lkri))
           AS unbilled
FROM aika a WHERE a.ht <> '999999-9999' AND a.ht <> 'YRITYSAIKA' AND rtrim(a.ht, ' ') <> ''
GROUP BY 1, 2, 3"""

REFERRAL_USE_RATE_MONTHLY_SQL = f"""
WITH r AS (
    SELECT ptr, min(l_pvm) AS first_day,
           bool_or(lahete IN ('V', 'N')) AS any_used, bool_or(lahete = 'L') AS any_unused
    FROM tulos GROUP BY ptr
),
d AS (
    SELECT r.*, (SELECT min(t.hlo) FROM tulos t WHERE t.ptr = r.ptr AND t.l_pvm = r.first_day) AS hlo FROM r
),
f AS (SELECT *, coalesce(any_used, false) AS used_, NOT coalesce(any_used, false) AND coalesce(any_unused, false) AS unused_
      FROM d)
SELECT {year('first_day')} AS vuosi, {month('first_day')} AS kuukausi, hlo, COUNT(*) AS made,
       COUNT(*) FILTER (WHERE used_) AS used, COUNT(*) FILTER (WHERE unused_) AS unused,
       CAST(COUNT(*) FILTER (WHERE used_) AS DOUBLE) / COUNT(*) AS use_rate
FROM f GROUP BY 1, 2, 3"""

RESULT_LAG_DAYS_SQL = f"""
SELECT {norm('ryhma')} AS ryhma_norm, pvm - l_pvm AS lag, COUNT(*) AS rows
FROM (SELECT DISTINCT * FROM tulos WHERE lahete IN ('V', 'N') AND pvm IS NOT NULL AND l_pvm IS NOT NULL)
GROUP BY 1, 2"""

IMAGING_TURNAROUND_SQL = f"""
SELECT {year('la.lah_pvm')} AS vuosi, p.tunnus, COUNT(*) AS studies, MIN(r.kuv_pvm - la.lah_pvm) AS min_days,
       MAX(r.kuv_pvm - la.lah_pvm) AS max_days, CAST(AVG(r.kuv_pvm - la.lah_pvm) AS DOUBLE) AS avg_days
FROM rad_tutkimus r JOIN lausunto la ON la.guid = r.guid LEFT JOIN palkkiot p ON p.koodi = r.koodi
WHERE r.kuv_pvm > 0 GROUP BY 1, 2"""

CARE_EPISODES_SQL = f"""
WITH v AS (SELECT ht, pvm, upper(rtrim(laji, ' ')) = 'CHAT' AS is_chat FROM aika WHERE {_KNOWN}),
g AS (SELECT *, CASE WHEN pvm - lag(pvm) OVER (PARTITION BY ht ORDER BY pvm) > {params.EPISODE_GAP_DAYS}
                     THEN 1 ELSE 0 END AS new_ep FROM v),
e AS (SELECT *, SUM(new_ep) OVER (PARTITION BY ht ORDER BY pvm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
      FROM g)
SELECT ht, MIN(pvm) AS alku, MAX(pvm) AS loppu, COUNT(*) AS visits, COUNT(*) FILTER (WHERE is_chat) AS chat_visits
FROM e GROUP BY ht, ep"""
