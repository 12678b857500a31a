"""Reports against the same rules applied row by row, on small tables and on tables with nulls and repeated rows and keys."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from refertrail import params
from refertrail.plans import reports
from tests.oracle import diff, multiset
from tests.plain import CHAT, IMAGING, LAB, LOAD, Clinic, bare, date, inside, key, norm, patient, rounded, total, week, year


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def clinic(request):
    return Clinic(request.getfixturevalue(request.param))


def same(df, want) -> None:
    got, want = multiset(df.collect()), multiset(want)
    assert got == want, diff(got, want)


def grouped(rows, by):
    out = defaultdict(list)
    for r in rows:
        out[by(r)].append(r)
    return out.items()


# ---------------------------------------------------------------- chat

def test_chat_stages(spark, clinic):
    doctors = clinic.eligible()
    same(reports.billed_chat_visits(spark, clinic.folder),
         [(v.ptr, v.lkri, v.ht, v.pvm, v.etns, v.summa, v.nro, v.laji) for v in clinic.billed_visits(doctors)])
    same(reports.lab_referrals_priced(spark, clinic.folder), set(clinic.priced_referrals(doctors)))


def measures(rows):
    return (sum(r.own for r in rows), sum(r.other for r in rows), sum(r.own + r.other for r in rows), len({r.ptr for r in rows}),
            sum(r.made for r in rows), sum(r.used for r in rows))


def test_chat_rollups(spark, clinic):
    pairs = clinic.pairs()
    used, unused = [r for r in pairs if r.used], [r for r in pairs if r.lahete not in (None, "V")]
    weekly = lambda r: (r.laji, year(r.pvm), week(r.pvm))
    same(reports.chat_weekly(spark, clinic.folder), [(*k, *measures(v)) for k, v in grouped(pairs, weekly)])
    same(reports.chat_weekly_used(spark, clinic.folder), [(*k, *measures(v)) for k, v in grouped(used, weekly)])
    same(reports.chat_weekly_used_value(spark, clinic.folder), [(*k, sum(r.other for r in v)) for k, v in grouped(used, weekly)])
    same(reports.chat_weekly_unused_value(spark, clinic.folder), [(*k, sum(r.other for r in v)) for k, v in grouped(unused, weekly)])
    same(reports.chat_monthly(spark, clinic.folder),
         [(*k, *measures(v)) for k, v in grouped(pairs, lambda r: (r.laji, year(r.pvm), date(r.pvm).month))])


def test_value_and_fanout_of_chat_referrals(spark, clinic):
    pairs, doctors = clinic.pairs(), clinic.eligible()
    want = []
    for y, v in grouped([r for r in pairs if r.used], lambda r: year(r.pvm)):
        referrals, euros = len({r.labr_id for r in v}), sum(e for *_, e in {(r.labr_id, r.l_nro, r.other) for r in v})
        want.append((y, referrals, euros, rounded(Decimal(euros) / referrals)))
    same(reports.value_per_chat_referral(spark, clinic.folder), want)
    visits, billed, priced = clinic.chat_visits(), clinic.billed_visits(doctors), set(clinic.priced_referrals(doctors))
    same(reports.chat_fanout_audit(spark, clinic.folder), [
        ("visits_in_window", len(visits), 0, len({v.ptr for v in visits})),
        ("billed_chat_visits", len(billed), total(v.summa for v in billed), len({v.ptr for v in billed})),
        ("lab_referrals_priced", len(priced), total(r[3] for r in priced), None),
        ("chat_attribution", len(pairs), total(r.own + r.other for r in pairs), len({r.ptr for r in pairs})),
    ])


def test_chat_weekly_by_payer(spark, clinic):
    payers = defaultdict(list)
    for x in clinic.rows("maksut"):
        if inside(x.pvm, CHAT):
            payers[x.nro].append(x.tns)
    rows = [(r, who) for r in clinic.pairs(older=True) for who in payers.get(r.v_nro, [None])]
    kind = lambda who: "muu" if who in ("T", "V", "Y") else "itse" if who == "P" else "tuntematon"
    want = []
    for (laji, y, w, used, made, who), v in grouped(rows, lambda x: (x[0].laji, year(x[0].pvm), week(x[0].pvm), x[0].used, x[0].made, x[1])):
        own, other, both, visits, n_made, n_used = measures([r for r, _ in v])
        want.append((laji, y, w, used, made, n_made, n_used, who, kind(who), len(v), own, other, both, visits, sum(r.labr_id is not None for r, _ in v)))
    same(reports.chat_weekly_by_payer(spark, clinic.folder), want)


def test_margin_of_chat_referrals(spark, clinic):
    costs = {x.koodi: x.kulu for x in clinic.rows("tuotekulut")}
    used = [r for r in clinic.pairs() if r.used]
    invoices = {(r.l_ht, r.l_pvm, r.l_nro) for r in used}
    lines = [x for x in clinic.billing if (x.ht, x.pvm, x.nro) in invoices and x.koodi not in params.COVID_BILLING_CODES
             and x.lab & set(clinic.groups.get(x.koodi, []))]
    want = []
    for y, v in grouped(used, lambda r: year(r.l_pvm)):
        mine, n = [x for x in lines if year(x.pvm) == y], len({r.labr_id for r in v})
        known = [x for x in mine if costs.get(x.koodi) is not None]
        sales, cost = sum(x.net or 0 for x in known), sum(costs[x.koodi] * x.lkm for x in known)
        other = sum(x.net or 0 for x in mine if x not in known)
        want.append((y, n, sales, cost, other, sales - cost, rounded(Decimal(sales - cost) / n)))
    same(reports.referral_margin(spark, clinic.folder), want)


def test_contents_of_chat_referrals(spark, clinic):
    taken = {r.labr_id for r in clinic.pairs() if r.used}
    tests = {tuple(vars(x).values()): x for x in clinic.results() if x.ptr in taken}.values()
    want = []
    for (group, code), v in grouped(tests, lambda x: (norm(x.ryhma), norm(x.tns))):
        n = len({x.ptr for x in v})
        want.append((group, code, n, len(v), n / len(taken)))
    same(reports.chat_referral_tests(spark, clinic.folder), want)


# ---------------------------------------------------------------- lab and imaging load

def test_lab_referrals(spark, clinic):
    whole = lambda r: (r.lkri, r.ht, r.pvm, r.visit, r.summa, r.ordered, r.lahete, r.tutkimus)
    same(reports.used_lab_referrals(spark, clinic.folder), [whole(r) for r in clinic.used_lab if r.tutkimus == "Muu"])
    same(reports.used_covid_referrals(spark, clinic.folder), [whole(r) for r in clinic.used_lab if r.tutkimus == "Covid"])
    same(reports.unused_lab_referrals(spark, clinic.folder), map(whole, clinic.unused_lab))
    every = clinic.used_lab + clinic.unused_lab
    same(reports.lab_referrals(spark, clinic.folder), [(r.lkri, r.ht, r.ordered, r.visit, r.summa, r.lahete, r.tutkimus) for r in every])
    covid = [r for r in every if r.tutkimus == "Covid" and r.ordered is not None]
    same(reports.covid_referrals_weekly(spark, clinic.folder), [
        (*k, sum(r.lahete == "V" for r in v), sum(r.lahete == "L" for r in v), total(r.summa for r in v))
        for k, v in grouped(covid, lambda r: (year(r.ordered), week(r.ordered)))])
    same(reports.lab_billing_without_referral(spark, clinic.folder), [
        (*k, len(v), total(r.summa for r in v))
        for k, v in grouped([r for r in clinic.used_lab if r.ordered is None], lambda r: (year(r.pvm), date(r.pvm).month, r.tutkimus))])
    want = []
    for y, v in grouped([r for r in clinic.used_lab if r.ordered is not None], lambda r: year(r.ordered)):
        sums = [(total(r.summa for r in w), who, len(w)) for who, w in grouped(v, lambda r: r.lkri)]
        sums.sort(key=lambda s: (s[0] is None, -(s[0] or 0), s[1].encode()))
        want += [(y, i, who, euros, n) for i, (euros, who, n) in enumerate(sums[:20], 1)]
    same(reports.top_referring_doctors(spark, clinic.folder), want)


def test_visits(spark, clinic):
    same(reports.payers_in_window(spark, clinic.folder), [(nro, who) for nro, all_ in clinic.payers.items() for who in all_])
    same(reports.visit_value_excl_lab_imaging(spark, clinic.folder),
         [(x.lkri, x.nro, x.ht, x.pvm, key(x.ht, x.pvm), x.summa) for x in clinic.visit_value])
    same(reports.visits_with_diagnosis(spark, clinic.folder),
         [(v.ptr, v.lkri, v.ht, v.pvm, v.etns, v.summa, v.nro, v.laji, v.dg, key(v.ht, v.pvm)) for v in clinic.visits])


def test_imaging_referrals(spark, clinic):
    whole = lambda r: (r.lkri, r.ht, r.pvm, r.visit, r.tunnus, r.summa, r.ordered, r.lahete)
    same(reports.imaging_referrals(spark, clinic.folder), map(whole, clinic.imaging))
    same(reports.used_imaging_referrals(spark, clinic.folder), [whole(r) for r in clinic.imaging if r.lahete == "V"])


def test_bi_rollups(spark, clinic):
    same(reports.lab_rollup_used(spark, clinic.folder), clinic.rollup(clinic.used_lab))
    unused = clinic.rollup(clinic.unused_lab, by_doctor=False, by_order=True, payer=False)
    same(reports.lab_rollup_unused(spark, clinic.folder), [r for r in unused if r[10] == 1])
    same(reports.imaging_rollup(spark, clinic.folder), [r[:-1] for r in clinic.rollup(clinic.imaging)])


def test_visits_with_and_without_referrals(spark, clinic):
    lab = {(r.visit, r.lkri) for r in clinic.used_lab}
    unused = {key(r.ht, r.ordered) for r in clinic.unused_lab}
    imaging = {(r.visit, r.lkri) for r in clinic.imaging}
    value = defaultdict(Decimal)
    for x in clinic.visit_value:
        value[x.lkri, x.ht, x.pvm] += x.summa or 0
    visits = [v for v in clinic.rows("aika") if inside(v.pvm, LOAD) and patient(v.ht)]
    at = lambda v: (key(v.ht, v.pvm), v.lkri)
    flags = lambda v: (year(v.pvm), v.laji, int(at(v) in lab or at(v)[0] in unused), int(at(v) in imaging))
    want = []
    for k, v in grouped(visits, flags):
        euros = sum(value[x.lkri, x.ht, x.pvm] for x in v)
        want.append((*k, len(v), euros, rounded(euros / len(v))))
    same(reports.visit_value_by_referral_yearly(spark, clinic.folder), want)
    count = lambda rows, by: {k: len(v) for k, v in grouped(rows, by)}
    n_lab, n_unused = count(clinic.used_lab, lambda r: (r.visit, r.lkri)), count(clinic.unused_lab, lambda r: key(r.ht, r.ordered))
    n_imaging = count(clinic.imaging, lambda r: (r.visit, r.lkri))
    want = []
    for k, v in grouped(visits, lambda v: (year(v.pvm), v.laji)):
        a = sum(n_lab.get(at(x), 0) + n_unused.get(at(x)[0], 0) for x in v)
        b = sum(n_imaging.get(at(x), 0) for x in v)
        want.append((*k, len(v), a, b, a / len(v), b / len(v)))
    same(reports.referrals_per_visit_yearly(spark, clinic.folder), want)


# ---------------------------------------------------------------- value chain

def made_tests(clinic):
    return [x for x in clinic.rows("tulos") if norm(x.tns) not in clinic.measurements]


def test_episodes(spark, clinic):
    visits, euros, referred = defaultdict(list), defaultdict(Decimal), set()
    for v in clinic.rows("aika"):
        if patient(v.ht) and bare(v.ht):
            visits[v.ht].append((v.pvm, v.ptr, v.laji and bare(v.laji).upper()))
    for x in clinic.billing:
        euros[x.ht, x.pvm] += x.net or 0
    referred |= {(x.ht, x.l_pvm) for x in made_tests(clinic)} | {(x.ht, x.lah_pvm) for x in clinic.rows("lausunto")}
    episodes = []
    for ht, mine in visits.items():
        mine.sort(key=lambda v: v[:2])
        parts = [[mine[0]]]
        for v in mine[1:]:
            parts.append([v]) if v[0] - parts[-1][-1][0] > 14 else parts[-1].append(v)
        for part in parts:
            covered = range(part[0][0], part[-1][0] + 15)
            episodes.append((year(part[0][0]), part[0][2], any((ht, d) in referred for d in covered), len(part), sum(euros.get((ht, d), 0) for d in covered)))
    want = []
    for k, v in grouped(episodes, lambda e: e[:3]):
        all_ = Decimal(sum(e[4] for e in v))
        want.append((*k, len(v), sum(e[3] for e in v), all_, rounded(all_ / len(v))))
    same(reports.episode_value_by_start(spark, clinic.folder), want)


def test_referral_rate_by_diagnosis(spark, clinic):
    lab = {(x.hlo, x.ht, x.l_pvm) for x in made_tests(clinic)}
    imaging = {(x.lah_tri, x.ht, x.lah_pvm) for x in clinic.rows("lausunto")}
    seen = {(v.ptr, v.lkri, v.ht, v.pvm, v.dg and bare(v.dg).upper() or None) for v in clinic.visits if bare(v.ht)}
    want = []
    for k, v in grouped(seen, lambda v: (year(v[3]), v[4])):
        a, b = (sum(x[1:4] in made for x in v) for made in (lab, imaging))
        want.append((*k, len(v), a, b, a / len(v), b / len(v)))
    same(reports.referral_rate_by_diagnosis(spark, clinic.folder), want)


def test_ledger(spark, clinic):
    entries = defaultdict(lambda: [set(), set(), set(), Decimal(0), Decimal(0), Decimal(0)])
    for v in clinic.rows("aika"):
        if inside(v.pvm, LOAD):
            entries[v.lkri, v.ht, v.pvm][0].add(v.ptr)
    for x in made_tests(clinic):
        if inside(x.l_pvm, LOAD):
            entries[x.hlo, x.ht, x.l_pvm][1].add(x.ptr)
    for x in clinic.rows("lausunto"):
        if inside(x.lah_pvm, LOAD):
            entries[x.lah_tri, x.ht, x.lah_pvm][2].add(x.guid)
    for x in clinic.visit_value:
        entries[x.lkri, x.ht, x.pvm][3] += x.summa or 0
    for place, rows, kind in ((4, clinic.used_lab, "tutkimus"), (5, [r for r in clinic.imaging if r.lahete == "V"], "tunnus")):
        for (lkri, ht, pvm, _), v in grouped(rows, lambda r: (r.lkri, r.ht, r.pvm, getattr(r, kind))):
            entries[lkri, ht, max((r.ordered for r in v if r.ordered is not None), default=pvm)][place] += v[0].summa or 0
    want = [(*k, *map(len, e[:3]), *e[3:]) for k, e in entries.items()
            if patient(k[1]) and bare(k[1]) and bare(k[0]) not in ("EILÄ", "WEB*", "EXT*", "*", "")]
    same(reports.visit_referral_value_job(spark, clinic.folder), want)
    # A rerun replaces the table.
    same(reports.visit_referral_value_job(spark, clinic.folder), want)


def test_visits_after_a_chat_visit(spark, clinic):
    rows, kind = [], lambda laji: laji and bare(laji).upper()
    for _, v in grouped([v for v in clinic.rows("aika") if patient(v.ht) and bare(v.ht)], lambda v: v.ht):
        v.sort(key=lambda x: (x.pvm, x.ptr))
        for x, after in zip(v, [*v[1:], None], strict=True):
            if kind(x.laji) == "CHAT":
                rows.append((x, after if after and after.pvm - x.pvm <= 14 else None))
    of_year = {y: len(v) for y, v in grouped(rows, lambda r: year(r[0].pvm))}
    want = []
    for k, v in grouped(rows, lambda r: (year(r[0].pvm), r[1] is not None, r[1] and kind(r[1].laji))):
        gaps = [after.pvm - x.pvm for x, after in v if after]
        want.append((*k, len(v), sum(after is not None and after.lkri == x.lkri for x, after in v), sum(gaps) / len(gaps) if gaps else None, len(v) / of_year[k[0]]))
    same(reports.chat_follow_up_visits(spark, clinic.folder), want)


def test_doctors_against_colleagues(spark, clinic):
    made, chapters = {(x.hlo, x.ht, x.l_pvm) for x in made_tests(clinic)}, defaultdict(set)
    for d in clinic.rows("kertomusdiagnoosit"):
        if d.dg_koodi and bare(d.dg_koodi):
            chapters[d.hlo_xxx, d.ht, d.pvm_xxx].add(d.dg_koodi[0].upper())
    visits = [(v.lkri, v.ht, v.pvm, v.laji and bare(v.laji).upper()) for v in clinic.rows("aika") if inside(v.pvm, LOAD) and patient(v.ht) and bare(v.ht)]
    kind = lambda v: (year(v[2]), v[3], min(chapters.get(v[:3], [None])))
    share = {k: sum(x[:3] in made for x in v) / len(v) for k, v in grouped(visits, kind)}
    want = []
    for k, v in grouped(visits, lambda v: (year(v[2]), v[0])):
        referred, expected = sum(x[:3] in made for x in v), sum(share[kind(x)] for x in v)
        want.append((*k, len(v), referred, expected, referred / expected if expected else None))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reports.doctor_referral_index(spark, clinic.folder).collect()}
    assert got.keys() == {w[:4] for w in want}
    for w in want:
        assert got[w[:4]] == pytest.approx(w[4:])


def test_tests_of_one_referral(spark, clinic):
    baskets = [sorted({norm(x.tns) for x in v}) for _, v in grouped([x for x in made_tests(clinic) if x.tns is not None], lambda x: x.ptr)]
    counts = Counter(c for b in baskets for k in range(1, len(b) + 1) for c in combinations(b, k))
    n = len(baskets)
    want = {}
    for c, m in counts.items():
        if len(c) > 1 and m >= 0.001 * n:
            want[" | ".join(c)] = (len(c), m, m / n, m / n / math.prod(counts[x,] / n for x in c))
    got = {r.tests: (r.size, r.referrals, r.share, r.lift) for r in reports.tests_ordered_together(spark, clinic.folder).collect()}
    assert want and got.keys() == want.keys()
    for tests, w in want.items():
        assert got[tests] == pytest.approx(w)


# ---------------------------------------------------------------- sales

def lines_in_window(clinic):
    return [x for x in clinic.billing if inside(x.pvm, LOAD)]


def is_lab(clinic, x) -> bool:
    return x.koodi in params.COVID_BILLING_CODES or bool(x.lab & set(clinic.groups.get(x.koodi, [])))


def is_imaging(clinic, x) -> bool:
    return bool(IMAGING & set(clinic.groups.get(x.koodi, [])))


def test_gross_and_net_sales(spark, clinic):
    payers = defaultdict(set)
    for x in clinic.rows("maksut"):
        payers[x.nro].add("muu" if x.tns in ("T", "V", "Y") else "itse" if x.tns == "P" else "tuntematon")
    kind = lambda x: "lab" if is_lab(clinic, x) else "imaging" if is_imaging(clinic, x) else "other"
    payer = lambda x: "useita" if len(payers[x.nro]) > 1 else next(iter(payers[x.nro]), "tuntematon")
    want = []
    for k, v in grouped(lines_in_window(clinic), lambda x: (year(x.pvm), kind(x), payer(x))):
        known = [x for x in v if x.own is not None and x.net is not None]
        gross = sum(x.own if x.source == "kaynnit" else abs(x.own) * (-1 if x.net < 0 else 1) for x in known)
        net = sum(x.net for x in known)
        want.append((*k, len(known), gross, net, len(v) - len(known), float(gross - net) / float(gross) if gross else None))
    same(reports.gross_and_net_sales(spark, clinic.folder), want)


def test_coverage_of_the_bi_load(spark, clinic):
    seen = {(v.ht, v.pvm, v.lkri) for v in clinic.rows("aika") if patient(v.ht)}

    def shown(x):
        own = any(g is not None and g not in LAB | IMAGING for g in clinic.groups.get(x.koodi, []))
        referred = bool(bare(x.ht)) and (x.ht, x.pvm, x.l_hlo) in seen
        return (own and (x.ht, x.pvm, x.doctor) in seen, referred and is_lab(clinic, x) and bare(x.l_hlo) not in ("EILÄ", "", "WEB*"),
                referred and is_imaging(clinic, x) and bare(x.l_hlo) not in ("*", "EXT*", ""))

    same(reports.bi_load_coverage(spark, clinic.folder), [
        (*k[:2], *k[2], len(v), sum(x.net or 0 for x in v)) for k, v in grouped(lines_in_window(clinic), lambda x: (x.source, year(x.pvm), shown(x)))])


def test_potential_of_tests_never_taken(spark, clinic):
    missed = defaultdict(int)
    for (_, code), v in grouped([x for x in made_tests(clinic) if x.tns is not None], lambda x: (x.ptr, norm(x.tns))):
        if any(x.lahete == "L" for x in v) and not any(x.lahete in ("V", "N") for x in v):
            missed[year(min(x.l_pvm for x in v)), code] += 1
    sold = dict(grouped([x for x in clinic.billing if x.net is not None], lambda x: (year(x.pvm), norm(x.koodi))))
    want = []
    for k, n in missed.items():
        units = sum(x.lkm for x in sold.get(k, []))
        price = rounded(Decimal(sum(x.net for x in sold[k])) / units) if units > 0 else None
        want.append((*k, n, price, None if price is None else n * price))
    same(reports.unused_referral_potential(spark, clinic.folder), want)


def test_lifecycle_of_referrals(spark, clinic):
    visits, lines = defaultdict(list), defaultdict(list)
    for v in clinic.rows("aika"):
        visits[v.lkri, v.ht, v.pvm].append(v.ptr)
    for x in clinic.billing:
        if x.l_hlo is not None and bare(x.ht) and x.pvm >= LOAD.min_day:
            if is_lab(clinic, x) and bare(x.l_hlo) not in ("EILÄ", "", "WEB*"):
                lines["lab", x.l_hlo, x.ht, x.pvm].append(x.net or 0)
            if is_imaging(clinic, x) and bare(x.l_hlo) not in ("*", "EXT*", ""):
                lines["imaging", x.l_hlo, x.ht, x.pvm].append(x.net or 0)
    studies = defaultdict(set)
    for x in clinic.rows("rad_tutkimus"):
        if x.kuv_pvm > 0:
            studies[x.guid].add(x.kuv_pvm)
    referrals = []
    for ptr, v in grouped(made_tests(clinic), lambda x: x.ptr):
        referrals.append(("lab", ptr, *min((x.l_pvm, x.hlo, x.ht) for x in v), {x.pvm for x in v if x.lahete in ("V", "N") and x.pvm is not None}))
    for x in clinic.rows("lausunto"):
        referrals.append(("imaging", x.guid, x.lah_pvm, x.lah_tri, x.ht, studies[x.guid]))
    want, taken = [], set()
    for kind, number, ordered, lkri, ht, done in sorted(referrals, key=lambda r: (r[0], r[2], r[1])):
        if inside(ordered, LOAD) and patient(ht) and bare(ht):
            keys = {(kind, lkri, ht, d) for d in done} - taken
            taken |= keys
            made = visits.get((lkri, ht, ordered)) or visits.get((lkri, ht, ordered - 1))
            want.append((kind, str(number), lkri, ht, ordered, min(made) if made else None, min(done, default=None),
                         total(e for k in keys for e in lines.get(k, []))))
    same(reports.referral_lifecycle_job(spark, clinic.folder), want)
