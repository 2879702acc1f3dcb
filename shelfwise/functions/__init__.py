"""Column expressions: strict parsing of feed text and calendar parts."""

from shelfwise.functions.calendar import month_index, month_of, month_start, year_of
from shelfwise.functions.parsing import (
    DEFAULT_DATE,
    is_blank,
    null_if,
    parse_date,
    parse_decimal,
    parse_float32_decimal,
    parse_long,
    valid_sale_key,
)

__all__ = [
    "DEFAULT_DATE", "is_blank", "month_index", "month_of", "month_start", "null_if",
    "parse_date", "parse_decimal", "parse_float32_decimal", "parse_long", "valid_sale_key",
    "year_of",
]
