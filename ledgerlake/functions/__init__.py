"""Column expressions for the text conversions and checks the warehouse relies on."""

from ledgerlake.functions.dates import file_date, is_date, parse_date, parse_datetime
from ledgerlake.functions.numbers import is_numeric, parse_int, to_money
from ledgerlake.functions.text import (
    as_text,
    charindex,
    cleanse_words,
    mask_tail,
    norm_key,
    rkey,
    text_len,
)

__all__ = [
    "as_text",
    "charindex",
    "cleanse_words",
    "file_date",
    "is_date",
    "is_numeric",
    "mask_tail",
    "norm_key",
    "parse_date",
    "parse_datetime",
    "parse_int",
    "rkey",
    "text_len",
    "to_money",
]
