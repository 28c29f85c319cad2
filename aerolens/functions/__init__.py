"""Column expressions built from Spark's native functions (no Python UDFs)."""

from aerolens.functions.geo import EARTH_RADIUS_KM, haversine_km, initial_bearing_deg
from aerolens.functions.timeparts import (
    delay_seconds,
    utc_date_text,
    utc_day,
    utc_hour_start,
    utc_snapshot_id,
)
from aerolens.functions.codes import (
    EMERGENCY_SQUAWKS,
    PLACEHOLDERS,
    decimal_or_null,
    is_usable_code,
    text_or_null,
)

__all__ = [
    "EARTH_RADIUS_KM", "haversine_km", "initial_bearing_deg", "delay_seconds", "utc_date_text",
    "utc_day", "utc_hour_start", "utc_snapshot_id", "EMERGENCY_SQUAWKS", "PLACEHOLDERS",
    "decimal_or_null", "is_usable_code", "text_or_null",
]
