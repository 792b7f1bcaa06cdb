"""Column -> Column building blocks; every one is a built-in Spark expression
so it stays inside whole-stage code generation."""

from comptoir.functions.amounts import (
    exact_sum, flat_discount, line_amount, net_income, tiered_discount)
from comptoir.functions.dates import (
    add_months_snapped, date_shift, days_since, epoch_seconds, format_day_month_year)
from comptoir.functions.text import (
    capitalise_first, change_case, code_slice, composite_key, control_trim,
    text_length, tokenize)
from comptoir.functions.validation import (
    has_digit_run, is_exact_digits, lenient_int, valid_phone)

__all__ = [
    "exact_sum", "flat_discount", "line_amount", "net_income", "tiered_discount",
    "add_months_snapped", "date_shift", "days_since", "epoch_seconds",
    "format_day_month_year",
    "capitalise_first", "change_case", "code_slice", "composite_key",
    "control_trim", "text_length", "tokenize", "has_digit_run", "is_exact_digits",
    "lenient_int", "valid_phone",
]
