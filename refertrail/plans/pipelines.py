"""Stage graphs of the three analyses, wired to validated sources.

Each property builds its stage once from the shared source frames, so a job
that needs several outputs plans every stage a single time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from refertrail import params
from refertrail.operators import attribution, billing, doctors, imaging, lab, visits
from refertrail.params import DayWindow
from refertrail.sources.tables import Sources

CHAT_TABLES = ("aika", "laskut", "kaynnit", "tulos", "eres_vrk_toimikortti")
LAB_TABLES = ("aika", "laskut", "kaynnit", "tulos", "maksut", "palkkiot", "kertomusdiagnoosit")
IMAGING_TABLES = ("aika", "laskut", "kaynnit", "maksut", "palkkiot", "kertomusdiagnoosit", "lausunto", "rad_tutkimus")

JOB_TABLES = tuple(dict.fromkeys(CHAT_TABLES + LAB_TABLES + IMAGING_TABLES))
LEDGER_TABLES = ("aika", "laskut", "kaynnit", "palkkiot", "tulos", "lausunto", "rad_tutkimus")


class ChatPipeline:
    """Chat visits and the lab referrals made from them, one analysis window."""

    def __init__(self, src: Sources, window: DayWindow = params.CHAT_WINDOW,
                 patterns: tuple[str, ...] = params.ELIGIBLE_SPECIALTY_PATTERNS):
        self.src = src
        self.window = window
        self.patterns = patterns

    @cached_property
    def eligible_doctors(self) -> DataFrame:
        return doctors.eligible_doctors(self.src.table("eres_vrk_toimikortti"), self.patterns)

    @cached_property
    def visit_billing_totals(self) -> DataFrame:
        return billing.visit_billing_totals(self.src.table("laskut"), self.src.table("kaynnit"), self.window)

    @cached_property
    def referral_billing_totals(self) -> DataFrame:
        return billing.referral_billing_totals(self.src.table("laskut"), self.src.table("kaynnit"), self.window)

    @cached_property
    def visits_in_window(self) -> DataFrame:
        return visits.chat_visits_in_window(self.src.table("aika"), self.window)

    @cached_property
    def billed_chat_visits(self) -> DataFrame:
        return visits.billed_chat_visits(
            self.src.table("aika"), self.visit_billing_totals, self.eligible_doctors, self.window
        )

    @cached_property
    def non_billable_codes(self) -> DataFrame:
        return lab.non_billable_codes(self.src.table("tulos"))

    @cached_property
    def billable_results(self) -> DataFrame:
        return lab.billable_results(self.src.table("tulos"), self.window, self.non_billable_codes)

    @cached_property
    def lab_referrals_priced(self) -> DataFrame:
        return lab.lab_referrals_priced(self.billable_results, self.referral_billing_totals, self.eligible_doctors)

    @cached_property
    def pairs(self) -> DataFrame:
        return attribution.chat_pairs(self.billed_chat_visits, self.lab_referrals_priced)


class LoadPipeline:
    """Visits with value and diagnosis, and lab and imaging referrals, for the BI load."""

    def __init__(self, src: Sources, window: DayWindow = params.LOAD_WINDOW,
                 imaging_day_owner: str = imaging.REPORT_DAY):
        self.src = src
        self.window = window
        self.imaging_day_owner = imaging_day_owner

    def _t(self, name: str) -> DataFrame:
        return self.src.table(name)

    @cached_property
    def palkkiot(self) -> DataFrame:
        return self.src.table("palkkiot")

    @cached_property
    def payers(self) -> DataFrame:
        return doctors.payers_in_window(self._t("maksut"), self.window)

    @cached_property
    def visit_value(self) -> DataFrame:
        return billing.visit_value_excl_lab_imaging(self._t("laskut"), self._t("kaynnit"), self.palkkiot, self.window)

    @cached_property
    def visits_with_diagnosis(self) -> DataFrame:
        return visits.visits_with_diagnosis(self._t("aika"), self.visit_value, self._t("kertomusdiagnoosit"), self.window)

    @cached_property
    def visits_with_payers(self) -> DataFrame:
        """Visits with diagnosis, a row for every payment of their invoice."""
        value = billing.with_payers(self.visit_value, self.payers)
        return visits.visits_with_diagnosis(self._t("aika"), value, self._t("kertomusdiagnoosit"), self.window)

    @cached_property
    def used_lab_referrals(self) -> DataFrame:
        return lab.used_lab_referrals(self._t("laskut"), self._t("kaynnit"), self.palkkiot, self._t("tulos"), self.window)

    @cached_property
    def used_covid_referrals(self) -> DataFrame:
        return lab.used_covid_referrals(self._t("laskut"), self._t("kaynnit"), self.palkkiot, self._t("tulos"), self.window)

    @cached_property
    def unused_lab_referrals(self) -> DataFrame:
        return lab.unused_lab_referrals(self._t("tulos"), self.window)

    @cached_property
    def lab_referrals(self) -> DataFrame:
        return lab.lab_referrals(self._t("laskut"), self._t("kaynnit"), self.palkkiot, self._t("tulos"), self.window)

    @cached_property
    def lab_attribution_used(self) -> DataFrame:
        return attribution.lab_attribution_used(self.visits_with_payers, self.lab_referrals)

    @cached_property
    def lab_attribution_unused(self) -> DataFrame:
        return attribution.lab_attribution_unused(
            self.visits_with_diagnosis, lab.unused_keyed_referrals(self.lab_referrals)
        )

    @cached_property
    def imaging_referrals(self) -> DataFrame:
        return imaging.imaging_referrals(
            self._t("laskut"), self._t("kaynnit"), self.palkkiot, self._t("lausunto"), self._t("rad_tutkimus"),
            self.window, self.imaging_day_owner,
        )

    @cached_property
    def imaging_attribution(self) -> DataFrame:
        return attribution.imaging_attribution(self.visits_with_payers, self.imaging_referrals)
