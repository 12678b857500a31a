"""The attribution rules once more, row by row in plain Python, to compare reports with on any small tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from types import SimpleNamespace as Row

import pyarrow.parquet as pq

from refertrail import params

LAB, LAB_OF_VISITS = {"LAB", "LAB1", "LAB4", "LABP"}, {"LAB", "LAB1", "LAB4", "LABP", "KNF", "KLF", "PAT"}
IMAGING = {"CT", "MRI", "RTG", "UÄ", "UÄG", "UÄK"}
CHAT, LOAD = params.CHAT_WINDOW, params.LOAD_WINDOW


def total(values):
    """SQL's sum: NULLs don't count, and only NULLs give NULL."""
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def rounded(x: Decimal, places: int = 2) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def bare(s: str | None) -> str | None:
    return s if s is None else s.rstrip(" ")


def norm(s: str | None) -> str | None:
    return s if s is None else s.replace("\xa0", " ").rstrip(" ").lower()


def date(day: int) -> dt.date:
    return params.EPOCH + dt.timedelta(days=day)


def year(day: int) -> int:
    return date(day).year


def week(day: int) -> int:
    """Weeks start on Sunday, and 1 January is in week 1."""
    d, jan1 = date(day), dt.date(date(day).year, 1, 1)
    return 1 + sum((jan1 + dt.timedelta(k)).weekday() == 6 for k in range(1, (d - jan1).days + 1))


def inside(day: int | None, window: params.DayWindow) -> bool:
    return day is not None and window.min_day <= day <= window.upper


def patient(ht: str) -> bool:
    return ht not in ("999999-9999", "YRITYSAIKA")


def key(ht: str, day: int) -> str:
    return f"{ht} | {day}"


def line_value(x: Row) -> Decimal | None:
    quantity = x.lkm
    if x.aika:
        quantity = rounded((Decimal(x.aika) - (1 if x.aika > 0 else -1)) / 360000, 5)
    return None if x.hinta is None else rounded(quantity * x.hinta)


class Clinic:
    """Source tables of one folder and the stages built on them, as lists of rows."""

    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, table: str) -> list[Row]:
        return [Row(**r) for r in pq.read_table(os.path.join(self.folder, f"{table}.parquet")).to_pylist()]

    @cached_property
    def billing(self) -> list[Row]:
        """Lines of both sources: doctor, l_hlo, nro, ht, pvm, koodi, net, gross, own (value as part of a visit), lab groups, source."""
        a = [Row(source="laskut", doctor=x.lkri, net=x.m_mk, gross=None if x.hinta is None else x.lkm * x.hinta, own=line_value(x), lab=LAB, **vars(x))
             for x in self.rows("laskut")]
        b = [Row(source="kaynnit", doctor=x.hlo, net=x.m_mk, gross=x.mk, own=x.mk, lab=LAB_OF_VISITS, lkm=Decimal(1), **vars(x)) for x in self.rows("kaynnit")]
        return a + b

    @cached_property
    def groups(self) -> dict[str, list]:
        out = defaultdict(list)
        for x in self.rows("palkkiot"):
            out[x.koodi].append(x.tunnus)
        return out

    @cached_property
    def measurements(self) -> set:
        return {norm(x.tns) for x in self.rows("tulos") if x.tns is not None and (
            norm(x.tns) in params.NON_BILLABLE_TEST_CODES or norm(x.ryhma) in params.NON_BILLABLE_TEST_GROUPS)}

    # ---- chat

    def eligible(self, licentiates: bool = False) -> Counter:
        found = Counter()
        for x in self.rows("eres_vrk_toimikortti"):
            s = (x.erikoisala or "").lower()
            found[x.hlo] += "työterv" in s or "yleislä" in s or licentiates and s.startswith("lääketieteen lisen")
        return found

    def invoices(self, doctor: str) -> dict:
        """(nro, euros) of each patient and day, a total for each source, invoice and ``doctor``."""
        sums = defaultdict(list)
        for x in self.billing:
            if inside(x.pvm, CHAT):
                sums[x.source, getattr(x, doctor), x.nro, x.ht, x.pvm].append(x.net)
        out = defaultdict(list)
        for (_, _, nro, ht, pvm), values in sums.items():
            out[ht, pvm].append((nro, total(values)))
        return out

    def chat_visits(self) -> list[Row]:
        return [x for x in self.rows("aika") if inside(x.pvm, CHAT) and patient(x.ht) and (bare(x.laji) or "").upper() == "CHAT"]

    def results(self, measurements: bool = False) -> list[Row]:
        return [x for x in self.rows("tulos") if inside(x.pvm, CHAT) and x.ryhma is not None and "covid" not in x.ryhma.lower()
                and (measurements or norm(x.tns) not in self.measurements)]

    def billed_visits(self, doctors: Counter) -> list[Row]:
        invoices = self.invoices("doctor")
        return [Row(**vars(x), nro=nro, summa=summa) for x in self.chat_visits() for nro, summa in invoices.get((x.ht, x.pvm), [(None, None)])
                for _ in range(doctors[x.lkri])]

    def priced_referrals(self, doctors: Counter, measurements: bool = False) -> list[tuple]:
        """(lkri, ht, pvm, summa, nro, lahete, ptr) for every result row and invoice of its patient and day."""
        invoices = self.invoices("l_hlo")
        return [(x.hlo, x.ht, x.pvm, summa, nro, x.lahete, x.ptr) for x in self.results(measurements)
                for nro, summa in invoices.get((x.ht, x.pvm), [(None, None)]) for _ in range(doctors[x.hlo])]

    def pairs(self, older: bool = False) -> list[Row]:
        """Visits with each referral of their patient made that day or the next."""
        doctors = self.eligible(licentiates=older)
        priced = self.priced_referrals(doctors, measurements=older)
        by_day = defaultdict(list)
        for r in priced if older else set(priced):
            by_day[r[1], r[2]].append(r)
        out = []
        for v in self.billed_visits(doctors):
            found = by_day.get((v.ht, v.pvm), []) + by_day.get((v.ht, v.pvm + 1), [])
            for _, _, day, euros, nro, lahete, ptr in found or [(None,) * 7]:
                own, other = v.summa or 0, euros or 0
                if older or own > 0 or other > 0:
                    out.append(Row(laji=v.laji, pvm=v.pvm, ptr=v.ptr, v_nro=v.nro, own=own, other=other, lahete=lahete, l_nro=nro,
                                   l_pvm=day, l_ht=v.ht, labr_id=ptr, made=int(euros is not None), used=int(lahete == "V")))
        return out

    # ---- lab and imaging load

    def _used(self, kinds_of, excluded: set) -> dict:
        """Euros billed per (kind, referrer, patient, day)."""
        sums = defaultdict(list)
        for x in self.billing:
            if x.l_hlo is not None and bare(x.l_hlo) not in excluded and bare(x.ht) and x.pvm >= LOAD.min_day:
                for kind in kinds_of(x):
                    sums[kind, x.l_hlo, x.ht, x.pvm].append(x.gross)
        return {k: total(v) for k, v in sums.items()}

    @cached_property
    def used_lab(self) -> list[Row]:
        def kinds(x):
            groups = self.groups.get(x.koodi, [None])
            return ["Covid" if x.koodi in params.COVID_BILLING_CODES else "Muu" for g in groups if x.koodi in params.COVID_BILLING_CODES or g in x.lab]
        ordered = defaultdict(set)
        for x in self.rows("tulos"):
            if bare(x.hlo) not in ("EILÄ", "WEB*") and x.lahete in ("V", "N") and x.tns is not None and x.l_pvm >= LOAD.min_day and (x.pvm or 10**9) <= LOAD.upper:
                ordered["Covid" if bare(x.tns) in params.COVID_RESULT_CODES else "Muu", x.hlo, x.ht, x.pvm].add(x.l_pvm)
        return [Row(lkri=k[1], ht=k[2], pvm=k[3], visit=key(k[2], k[3]), summa=euros, ordered=day, lahete="V", tutkimus=k[0])
                for k, euros in self._used(kinds, {"EILÄ", "", "WEB*"}).items() for day in ordered.get(k, [None])]

    @cached_property
    def unused_lab(self) -> list[Row]:
        found = {(x.hlo, x.ht, x.l_pvm, "Covid" if bare(x.tns) in params.COVID_RESULT_CODES else "Muu") for x in self.rows("tulos")
                 if bare(x.hlo) not in ("EILÄ", "", "WEB*") and x.lahete == "L" and x.l_pvm >= LOAD.min_day and (x.pvm or 10**9) <= LOAD.upper}
        return [Row(lkri=lkri, ht=ht, pvm=None, visit=None, summa=None, ordered=day, lahete="L", tutkimus=kind) for lkri, ht, day, kind in found]

    @cached_property
    def studies(self) -> list[Row]:
        """Studies of the reports in the window, with each price group of their code; a report without an unperformed one has an empty study."""
        of = defaultdict(list)
        for s in self.rows("rad_tutkimus"):
            of[s.guid].append(s)
        out = []
        for x in self.rows("lausunto"):
            if bare(x.lah_tri) in ("EXT*", "*") or not bare(x.ht) or x.lah_pvm < LOAD.min_day or (x.pvm or 10**9) > LOAD.upper:
                continue
            mine = of[x.guid] if any(s.kuv_pvm == 0 for s in of[x.guid]) else [*of[x.guid], Row(koodi=None, kuv_pvm=None)]
            out += [Row(lkri=x.lah_tri, ht=x.ht, ordered=x.lah_pvm, done=s.kuv_pvm or 0, tunnus=g) for s in mine for g in self.groups.get(s.koodi, [None])]
        return out

    @cached_property
    def imaging(self) -> list[Row]:
        ordered, performed = defaultdict(set), set()
        for s in self.studies:
            if s.done > 0:
                ordered[s.tunnus, s.lkri, s.ht, s.done].add(s.ordered)
                performed.add((s.lkri, s.ht, s.ordered, s.tunnus))
        billed = self._used(lambda x: [g for g in self.groups.get(x.koodi, []) if g in IMAGING], {"*", "EXT*", ""})
        used = [Row(lkri=k[1], ht=k[2], pvm=k[3], visit=key(k[2], k[3]), tunnus=k[0], summa=euros, ordered=day, lahete="V")
                for k, euros in billed.items() for day in ordered.get(k, [None])]
        open_ = {(s.lkri, s.ht, s.ordered, s.tunnus) for s in self.studies if s.done == 0}
        return used + [Row(lkri=k[0], ht=k[1], pvm=None, visit=key(k[1], k[2]), tunnus=k[3], summa=None, ordered=k[2], lahete="L")
                       for k in open_ if k[3] is None or k not in performed]

    @cached_property
    def visit_value(self) -> list[Row]:
        sums = defaultdict(list)
        for x in self.billing:
            if inside(x.pvm, LOAD):
                for g in self.groups.get(x.koodi, []):
                    if g is not None and g not in LAB | IMAGING:
                        sums[x.source, x.doctor, x.nro, x.ht, x.pvm].append(x.own)
        return [Row(lkri=k[1], nro=k[2], ht=k[3], pvm=k[4], summa=total(v)) for k, v in sums.items()]

    @cached_property
    def visits(self) -> list[Row]:
        """Visits with each line of their own value and each diagnosis."""
        value, diagnoses = defaultdict(list), defaultdict(list)
        for x in self.visit_value:
            value[x.lkri, x.ht, x.pvm].append(x)
        for d in self.rows("kertomusdiagnoosit"):
            diagnoses[d.hlo_xxx, d.ht, d.pvm_xxx].append(d.dg_koodi and d.dg_koodi[:5])
        out = []
        for v in self.rows("aika"):
            if inside(v.pvm, LOAD) and patient(v.ht):
                k = v.lkri, v.ht, v.pvm
                for s in value.get(k) or [None]:
                    for g in (diagnoses.get(k) or [None]) if s else [None]:
                        out.append(Row(**vars(v), summa=s and s.summa, nro=s and s.nro, dg=g))
        return out

    @cached_property
    def payers(self) -> dict:
        out = defaultdict(list)
        for x in self.rows("maksut"):
            if inside(x.pvm, LOAD):
                out[x.nro].append(x.tns)
        return out

    def rollup(self, referrals: list[Row], by_doctor: bool = True, by_order: bool = False, payer: bool = True) -> list[tuple]:
        """BI rows: visits with each of ``referrals`` on their day, without repeats, then payers, summed per week and flags."""
        at = defaultdict(list)
        for r in referrals:
            where = key(r.ht, r.ordered) if by_order else r.visit
            if where is not None:
                at[(where, r.lkri) if by_doctor else where].append(r)
        none = Row(visit=None, lahete=None, summa=None, tutkimus=None)
        rows = set()
        for v in self.visits:
            where = key(v.ht, v.pvm)
            for r in at.get((where, v.lkri) if by_doctor else where, [none]):
                made = r.lahete is not None if by_order or not hasattr(r, "tutkimus") else r.summa is not None
                rows.add((v.etns, v.pvm, v.nro, v.laji, v.ptr, v.dg, r.visit, r.lahete, int(made), v.summa or 0, r.summa or 0, getattr(r, "tutkimus", None)))
        sums = defaultdict(list)
        for etns, pvm, nro, laji, ptr, dg, visit, lahete, made, own, other, test in rows:
            for who in self.payers.get(nro, [None]) if payer else [None]:
                k = etns, laji, year(pvm), date(pvm).month, week(pvm), made, int(lahete == "V"), dg, who, test
                sums[k].append((own, other, ptr, visit))
        return [(*k[:5], sum(x[0] for x in v), sum(x[1] for x in v), sum(x[0] + x[1] for x in v), len({x[2] for x in v}),
                 sum(x[3] is not None for x in v), *k[5:]) for k, v in sums.items()]
