"""Column-level functions: time parsing and keys, weather fields, risk formulas."""

from berthwise.functions.risk import (
    above,
    baseline_risk,
    risk_delta,
    risk_tier,
    severity_band,
    threat_label,
    total_system_risk,
)
from berthwise.functions.timefns import (
    EVENT_TIME_PATTERN,
    epoch_seconds,
    hours_between,
    parse_event_time,
    parse_time,
    seconds_between,
    utc_date,
    utc_hour,
)
from berthwise.functions.weather import (
    is_json_object,
    reject_reason,
    weather_fields,
    weather_score,
)

hour_bucket = utc_hour

__all__ = [
    "EVENT_TIME_PATTERN",
    "above",
    "baseline_risk",
    "epoch_seconds",
    "hour_bucket",
    "hours_between",
    "is_json_object",
    "parse_event_time",
    "parse_time",
    "reject_reason",
    "risk_delta",
    "risk_tier",
    "seconds_between",
    "severity_band",
    "threat_label",
    "total_system_risk",
    "utc_date",
    "utc_hour",
    "weather_fields",
    "weather_score",
]
