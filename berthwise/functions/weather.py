"""Weather payload fields and the weather risk score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from berthwise.functions.timefns import col

NO_WIND_REASON = "No wind data"
INVALID_JSON_REASON = "invalid JSON"


def json_type(value: Column) -> Column:
    """The SQL type of a parsed JSON value, such as STRING or OBJECT<...>; empty when there is none."""
    return F.coalesce(F.schema_of_variant(value), F.lit(""))


def whole_json(payload: Column) -> Column:
    """The parsed JSON value that is the whole text; NULL if text is missing or follows it.

    The parser stops after the first value. Inside an object with a last field of
    its own, that field is only found, as the second of two, if nothing else stands between.
    """
    framed = F.try_parse_json(F.concat(F.lit('{"body": '), payload, F.lit(', "end": true}')))
    fields = F.size(F.try_variant_get(framed, "$", "map<string, variant>"))
    whole = F.try_variant_get(framed, "$.end", "boolean") & (fields == 2)
    return F.when(whole, F.try_variant_get(framed, "$.body", "variant"))


def is_json_object(payload: str | Column) -> Column:
    """True when the whole text is one valid JSON object (cut-off text, or more text after it, is not)."""
    return json_type(whole_json(col(payload))).startswith("OBJECT")


def json_number(body: Column, path: str) -> Column:
    """The number at a path of a parsed JSON body; NULL when there is anything else."""
    is_number = json_type(F.try_variant_get(body, path, "variant")).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(is_number, F.try_variant_get(body, path, "double"))


def weather_fields(payload: str | Column) -> Column:
    """Struct ``usable, wind_speed, rain_1h, message`` parsed from a response body.

    A response is usable when it is a JSON object whose ``wind`` is an object
    (an empty one counts). Wind speed and one-hour rain default to 0 when they
    are no numbers; both are NULL for unusable responses. ``message`` is the
    top-level message of any JSON object, if it is a text.
    """
    p = col(payload)
    body = whole_json(p)
    obj = json_type(body).startswith("OBJECT")
    usable = obj & json_type(F.try_variant_get(body, "$.wind", "variant")).startswith("OBJECT")
    message = F.try_variant_get(body, "$.message", "variant")
    return F.struct(
        usable.alias("usable"),
        F.when(usable, F.coalesce(json_number(body, "$.wind.speed"), F.lit(0.0))).alias("wind_speed"),
        F.when(usable, F.coalesce(json_number(body, "$.rain['1h']"), F.lit(0.0))).alias("rain_1h"),
        F.when(obj & (json_type(message) == "STRING"), F.try_variant_get(body, "$.message", "string")).alias("message"),
        obj.alias("is_object"),
    )


def weather_score(
    wind: str | Column,
    rain: str | Column,
    wind_scale: float = 20.0,
    rain_scale: float = 10.0,
    cap: float = 1.0,
) -> Column:
    """``wind / 20 + rain / 10`` capped at 1; no lower bound.

    Inputs are defaulted to 0 first, because ``least(NULL, 1.0)`` is 1.0.
    """
    w = F.coalesce(col(wind), F.lit(0.0))
    r = F.coalesce(col(rain), F.lit(0.0))
    return F.least(w / F.lit(wind_scale) + r / F.lit(rain_scale), F.lit(cap))


def reject_reason(fields: str | Column) -> Column:
    """Why a parsed response cannot be scored (NULL when it is usable)."""
    f = col(fields)
    return (
        F.when(f["usable"], F.lit(None).cast("string"))
        .when(f["is_object"] & f["message"].isNotNull(), f["message"])
        .when(f["is_object"], F.lit(NO_WIND_REASON))
        .otherwise(F.lit(INVALID_JSON_REASON))
    )
