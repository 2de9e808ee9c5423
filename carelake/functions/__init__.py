"""Column expressions shared by the operators; all run inside the JVM."""

from carelake.functions.time import (
    days_in_range,
    hour_start,
    local_day,
    local_midnight_ms,
    parse_utc_text,
    seconds_between,
)
from carelake.functions.uuids import canonical_uuid, is_uuid_text, name_based_uuid

__all__ = [
    "canonical_uuid",
    "days_in_range",
    "hour_start",
    "is_uuid_text",
    "local_day",
    "local_midnight_ms",
    "name_based_uuid",
    "parse_utc_text",
    "seconds_between",
]
