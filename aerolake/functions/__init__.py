"""Column helpers shared by the jobs: time, labels, rounding and text."""
from aerolake.functions.text import blank_to_null, scrub_delimiter_col
from aerolake.functions.time import (
    format_iso_utc,
    minutes_between,
    parse_timestamp,
    trailing_window,
    utc_hour,
)

__all__ = [
    "blank_to_null", "format_iso_utc", "minutes_between",
    "parse_timestamp",
    "scrub_delimiter_col", "trailing_window", "utc_hour",
]
