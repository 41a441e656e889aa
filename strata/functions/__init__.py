"""Column expressions shared by the jobs."""

from strata.functions.dates import (age_band_by_calendar, age_band_by_days, as_of_date,
                                    duration_hours, format_epoch_micros, parse_iso_timestamp,
                                    wait_minutes, weekday_pt)
from strata.functions.domain import (cancellation_flag, cdc_operation_label,
                                     coverage_minus_expenses, over_expenses, prefix_key,
                                     state_region, vital_status)
from strata.functions.text import (collapse_whitespace, extract_parenthetical, full_name,
                                   lower_trim, strip_parenthetical, title_case, trimmed_title,
                                   unicode_trim, upper_trim)

__all__ = [
    "age_band_by_calendar", "age_band_by_days", "as_of_date", "cancellation_flag",
    "cdc_operation_label", "collapse_whitespace", "coverage_minus_expenses", "duration_hours",
    "extract_parenthetical", "format_epoch_micros", "full_name", "lower_trim", "over_expenses",
    "parse_iso_timestamp", "prefix_key", "state_region", "strip_parenthetical", "title_case",
    "trimmed_title", "unicode_trim", "upper_trim", "vital_status", "wait_minutes", "weekday_pt",
]
