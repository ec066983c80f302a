"""Rules for raw fare-quote request bodies, as column expressions.

Bodies are parsed once into Spark's VARIANT type, whose per-value type tells
a JSON integer (BIGINT) from a decimal (230.0), a string ("230"), a boolean
or a JSON null, which a schema-based `from_json` would blur together.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED_FIELDS = ("pickup_zone", "dropoff_zone", "pickup_datetime")
# Valid zone ids of a quote, and passenger counts a quote accepts.
MIN_ZONE, MAX_ZONE = 1, 263
MIN_PASSENGERS, MAX_PASSENGERS = 1, 4
DEFAULT_PASSENGERS = 1
# A pickup time: date and time separated by a space or 'T'.
DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})\z"


def body_text(body: Column) -> Column:
    """The body as JSON text: a null or empty body means {}."""
    return F.when(body.isNull() | (body == ""), F.lit("{}")).otherwise(body)


def parse_document(text: Column) -> Column:
    """VARIANT of a text that is one JSON value and nothing more; else null.

    The parser stops at the end of the first value. Inside an object, whose last
    field must still be found, a text that ends early or late shows; inside an
    array, one that goes on with further values or fields does.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"_body":'), text, F.lit(',"_end":1}')))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    ended = F.try_variant_get(wrapped, "$._end", "int") == 1
    alone = F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(ended & alone, F.variant_get(wrapped, "$._body", "variant"))


def parsed_body(body: Column) -> Column:
    """VARIANT of the body; bad JSON is null."""
    return parse_document(body_text(body))


def is_object_text(text: Column) -> Column:
    """For text that parses as JSON: whether it is an object. Valid JSON
    whose first non-blank character is '{' can only be an object, which
    avoids walking a large parsed body to learn its type."""
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The field as a VARIANT: SQL null when absent, variant null when JSON null."""
    return F.variant_get(v, f"$.{name}", "variant")


FIELDS = ("pickup_zone", "dropoff_zone", "pickup_datetime", "passenger_count")


def field_columns(v: Column) -> dict[str, Column]:
    """Per field: its variant (`_f_<name>`) and its variant type (`_t_<name>`),
    extracted once per request so the rules below only read small values."""
    out = {}
    for name in FIELDS:
        out[f"_f_{name}"] = field(v, name)
    return out


def type_columns() -> dict[str, Column]:
    return {f"_t_{name}": F.schema_of_variant(F.col(f"_f_{name}")) for name in FIELDS}


def int_in_range(name: str, lo: int, hi: int) -> Column:
    """True when the field is a JSON integer within [lo, hi]."""
    value = F.try_variant_get(F.col(f"_f_{name}"), "$", "bigint")
    return F.coalesce((F.col(f"_t_{name}") == "BIGINT") & value.between(lo, hi), F.lit(False))


def int_value(name: str) -> Column:
    return F.try_variant_get(F.col(f"_f_{name}"), "$", "int")


def pickup_time() -> Column:
    """The pickup time as a wall-clock timestamp, or null when it is not a
    real calendar time written as the pattern requires."""
    text = F.when(
        F.col("_t_pickup_datetime") == "STRING", F.try_variant_get(F.col("_f_pickup_datetime"), "$", "string")
    )
    part = [F.regexp_extract(text, DATETIME_PATTERN, i) for i in range(1, 7)]
    matches = F.coalesce(text.rlike(DATETIME_PATTERN), F.lit(False))
    ts = F.try_make_timestamp_ntz(*[p.cast("int") for p in part])
    return F.when(matches & (part[5].cast("int") < 60), ts)


def first_error(parsed: Column, is_object: Column) -> tuple[Column, Column]:
    """(error_kind, error_field) of the first failing rule, nulls when valid.

    Reads the columns made by `field_columns` and `type_columns`.
    """
    kind = F.when(parsed.isNull(), F.lit("invalid_json"))
    name = F.when(parsed.isNull(), F.lit(None).cast("string"))
    for f in REQUIRED_FIELDS:
        missing = ~is_object | F.col(f"_f_{f}").isNull()
        kind = kind.when(missing, F.lit("missing"))
        name = name.when(missing, F.lit(f))
    for f in ("pickup_zone", "dropoff_zone"):
        bad = ~int_in_range(f, MIN_ZONE, MAX_ZONE)
        kind = kind.when(bad, F.lit("bad_value"))
        name = name.when(bad, F.lit(f))
    bad_passengers = F.col("_f_passenger_count").isNotNull() & ~int_in_range(
        "passenger_count", MIN_PASSENGERS, MAX_PASSENGERS
    )
    kind = kind.when(bad_passengers, F.lit("bad_value"))
    name = name.when(bad_passengers, F.lit("passenger_count"))
    bad_time = F.col("_pickup_ts").isNull()
    kind = kind.when(bad_time, F.lit("bad_value"))
    name = name.when(bad_time, F.lit("pickup_datetime"))
    return kind, name
