"""Column helpers: value parsing, text cleansing, keys and bands."""

from starmart.functions.keys import batch_id_of, surrogate_key
from starmart.functions.parsing import (
    is_missing, parse_date, parse_decimal, parse_whole, text_fits,
)
from starmart.functions.text import full_name, income_level, title_case

__all__ = [
    "batch_id_of", "surrogate_key", "is_missing", "parse_date", "parse_decimal",
    "parse_whole", "text_fits", "full_name", "income_level", "title_case",
]
