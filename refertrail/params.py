"""Job parameters and the fixed code lists the attribution rules depend on.

Day numbers count days from 1800-12-28, so 2019-01-01 is 79627.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

EPOCH = _dt.date(1800, 12, 28)


def day_number(d: _dt.date) -> int:
    """Day number of a calendar date."""
    return (d - EPOCH).days


def today_day_number() -> int:
    """Day number of today's UTC date."""
    return day_number(_dt.datetime.now(_dt.timezone.utc).date())


@dataclass(frozen=True)
class DayWindow:
    """Closed range of day numbers; ``max_day=None`` means today."""

    min_day: int
    max_day: int | None = None

    @property
    def upper(self) -> int:
        return today_day_number() if self.max_day is None else self.max_day


# Chat analysis window: calendar year 2022.
CHAT_WINDOW = DayWindow(day_number(_dt.date(2022, 1, 1)), day_number(_dt.date(2022, 12, 31)))
# BI load window: from 2019-01-01 up to today.
LOAD_WINDOW = DayWindow(day_number(_dt.date(2019, 1, 1)), None)

SUNDAY = "sunday"
MONDAY = "monday"

# Patient ids that are not patients: an unbooked slot and a company booking.
SENTINEL_PATIENTS = ("999999-9999", "YRITYSAIKA")

# Test codes that are measurements rather than billable lab tests, in normal
# form (no-break spaces as blanks, trailing blanks removed, lower case).
NON_BILLABLE_TEST_CODES = (
    "0006", "051", "1. savuk", "2095", "2097", "2099", "2770", "2939", "3914",
    "askivuos", "audit", "bbi", "bdi", "bmi", "fsiirto", "hammas", "kuul", "lb",
    "paino", "pituus", "pulssi", "rr", "siirto", "syke", "tupakka", "työkyky",
    "työkyky2", "vymp",
)
# Test groups whose every code is a measurement, in normal form.
NON_BILLABLE_TEST_GROUPS = ("bmind", "tth-screen")

# Covid product codes on billing lines.
COVID_BILLING_CODES = (
    "6466", "6478", "6492", "6479", "11034", "11077", "9901", "7904", "11091",
    "10943", "11109", "11228",
)
# Covid test codes on lab result rows.
COVID_RESULT_CODES = (
    "6466", "6478", "6492", "6466,CVL", "6466,CVS", "6479", "11033", "10843",
    "11034", "11036", "11077", "9901", "7904", "11091", "10943", "11228",
)

# Price groups that mark a billing line as a lab test.
LAB_GROUPS_INVOICE = ("LAB", "LAB1", "LAB4", "LABP")
LAB_GROUPS_VISIT = ("LAB", "LAB1", "LAB4", "LABP", "KNF", "KLF", "PAT")
# Price groups that mark a billing line as an imaging study.
IMAGING_GROUPS = ("CT", "MRI", "RTG", "UÄ", "UÄG", "UÄK")
# Price groups left out of a visit's own value.
EXCLUDED_FROM_VISIT_VALUE = LAB_GROUPS_INVOICE + IMAGING_GROUPS

# Referrer codes that are not a referring doctor ('WEB*' and 'EXT*' are literals).
EXCLUDED_LAB_REFERRERS = ("EILÄ", "", "WEB*")
EXCLUDED_RESULT_REFERRERS = ("EILÄ", "WEB*")
EXCLUDED_IMAGING_REFERRERS = ("*", "EXT*", "")
EXCLUDED_REPORT_REFERRERS = ("EXT*", "*")

# Specialty patterns of doctors whose chat referrals are analysed:
# occupational health and general practice.
ELIGIBLE_SPECIALTY_PATTERNS = ("%työterv%", "%yleislä%")
# The older chat variant also admitted licentiates.
ELIGIBLE_SPECIALTY_PATTERNS_WITH_LICENTIATES = ELIGIBLE_SPECIALTY_PATTERNS + ("lääketieteen lisen%",)

# Payer codes: other payers and self-paying.
OTHER_PAYER_CODES = ("T", "V", "Y")
SELF_PAYER_CODES = ("P",)

# Gap in days that starts a new care episode.
EPISODE_GAP_DAYS = 14
