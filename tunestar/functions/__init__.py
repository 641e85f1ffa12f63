"""Column expressions used across the library; all run inside the JVM (no Python UDFs)."""

from tunestar.functions.dates import previous_day
from tunestar.functions.text import (
    digits_only,
    empty_to_null,
    is_decimal_number,
    parse_number,
    path_date,
    plain_text,
)
from tunestar.functions.time import (
    calendar_parts,
    epoch_ms_to_date,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    utc_date,
    weekday_number,
)

__all__ = [
    "calendar_parts", "digits_only", "empty_to_null", "epoch_ms_to_date",
    "epoch_ms_to_second", "epoch_ms_to_timestamp", "is_decimal_number",
    "parse_number", "path_date", "plain_text", "previous_day", "utc_date", "weekday_number",
]
