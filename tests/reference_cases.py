"""Each report paired with the reference SQL that states independently what it returns."""

from __future__ import annotations

from refertrail.operators import sql_chat, sql_quality
from refertrail.plans import reports
from refertrail.streaming.daily_billing import DAILY_BILLING_SQL

CASES = {
    "billable_results": (reports.billable_results, sql_chat.BILLABLE_RESULTS_SQL),
    "eligible_doctors": (reports.eligible_doctors, sql_chat.ELIGIBLE_DOCTORS_SQL),
    "non_billable_codes": (reports.non_billable_codes, sql_chat.NON_BILLABLE_CODES_SQL),
    "referral_billing_totals": (reports.referral_billing_totals, sql_chat.REFERRAL_BILLING_TOTALS_SQL),
    "visit_billing_totals": (reports.visit_billing_totals, sql_chat.VISIT_BILLING_TOTALS_SQL),
    "billing_source_overlap": (reports.billing_source_overlap, sql_quality.BILLING_SOURCE_OVERLAP_SQL),
    "care_episodes": (reports.care_episodes, sql_quality.CARE_EPISODES_SQL),
    "day_calendar": (reports.day_calendar, sql_quality.DAY_CALENDAR_SQL),
    "doctors_with_two_specialties": (reports.doctors_with_two_specialties, sql_quality.DOCTORS_WITH_TWO_SPECIALTIES_SQL),
    "imaging_turnaround": (reports.imaging_turnaround, sql_quality.IMAGING_TURNAROUND_SQL),
    "line_value_hours": (reports.line_value_hours, sql_quality.LINE_VALUE_HOURS_SQL),
    "payer_class": (reports.payer_class, sql_quality.PAYER_CLASS_SQL),
    "price_list_conflicts": (reports.price_list_conflicts, sql_quality.PRICE_LIST_CONFLICTS_SQL),
    "referral_use_rate_monthly": (reports.referral_use_rate_monthly, sql_quality.REFERRAL_USE_RATE_MONTHLY_SQL),
    "repeated_billing_lines": (reports.repeated_billing_lines, sql_quality.REPEATED_BILLING_LINES_SQL),
    "result_lag_days": (reports.result_lag_days, sql_quality.RESULT_LAG_DAYS_SQL),
    "source_quality_profile": (reports.source_quality_profile, sql_quality.SOURCE_QUALITY_PROFILE_SQL),
    "test_code_forms": (reports.test_code_forms, sql_quality.TEST_CODE_FORMS_SQL),
    "visits_without_billing": (reports.visits_without_billing, sql_quality.VISITS_WITHOUT_BILLING_SQL),
    "streaming_daily_billing": (reports.streaming_daily_billing, DAILY_BILLING_SQL),
}
