"""Column expressions shared by the jobs.  All are built-in Spark expressions, so they
run inside whole-stage code generation."""

from tally.functions.text import nullify_tokens, trim_unicode, normalize_customer_id, WHITE_SPACE
from tally.functions.parse import parse_iso_date, parse_number, NUMBER_PATTERN, ISO_DATE_PATTERN
from tally.functions.money import round_cents
from tally.functions.calendar import month_label, month_name_pt, window_start, utc_date, utc_day_start

__all__ = [
    "nullify_tokens", "trim_unicode", "normalize_customer_id", "WHITE_SPACE",
    "parse_iso_date", "parse_number", "NUMBER_PATTERN", "ISO_DATE_PATTERN",
    "round_cents", "month_label", "month_name_pt", "window_start", "utc_date", "utc_day_start",
]
