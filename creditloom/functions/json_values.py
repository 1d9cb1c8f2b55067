"""Strict per-field casting of JSON values.

A typed `from_json` is too lenient about some input (a number in a string field, a date without a
time) and too strict about other input (a quoted number), and it cannot distinguish a missing field
from a malformed one. Fields are therefore parsed as raw values first and then cast here.
"""

INTEGER_PATTERN = r"\A-?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
COMMON_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z?\z"
# An ISO 8601 calendar date and a time to the hour or finer, with or without separators. Group 8 is the offset.
ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?\z"

# Strings and booleans must have the matching JSON type, which only a variant preserves. Numbers and
# timestamps are validated by format, whether quoted or not.
JSON_TYPES = {"string": "STRING", "boolean": "BOOLEAN"}


def raw_type(sql_type: str) -> str:
    """Return the type to use in the `from_json` schema for a field that will be cast to `sql_type`."""
    return "variant" if sql_type in JSON_TYPES else "string"


def is_missing(raw: str, sql_type: str) -> str:
    """Return a predicate that is true if the key is missing or its value is a JSON null."""
    return (
        f"({raw} IS NULL OR is_variant_null({raw}))"
        if sql_type in JSON_TYPES
        else f"({raw} IS NULL)"
    )


def cast_raw_value(raw: str, sql_type: str) -> str:
    """Cast a raw field to `sql_type`, returning null if it is missing or malformed. Timestamps are converted to UTC."""
    cast_expr = f"try_cast({raw} AS {sql_type})"
    if sql_type in JSON_TYPES:
        return f"CASE WHEN schema_of_variant({raw}) = '{JSON_TYPES[sql_type]}' THEN {cast_expr} END"
    if sql_type == "bigint":
        return f"CASE WHEN {raw} RLIKE r'{INTEGER_PATTERN}' THEN {cast_expr} END"
    if sql_type == "double":
        return f"CASE WHEN {raw} RLIKE r'{DECIMAL_PATTERN}' AND abs({cast_expr}) < double('inf') THEN {cast_expr} END"
    if sql_type == "timestamp_ntz":
        normalized = f"regexp_replace({raw}, r'{ISO_TIMESTAMP_PATTERN}', '$1-$2-$3T$4:$5:$6.$7') || '0'"
        local_ts = f"try_cast(replace(replace({normalized}, '::', ':00:'), ':.', ':00.') AS {sql_type})"
        zone = f"'UTC' || regexp_extract({raw}, r'{ISO_TIMESTAMP_PATTERN}', 8)"
        is_valid_zone = (
            f"try_cast('2000-01-01T00:00:00' || {zone} AS {sql_type}) IS NOT NULL"
        )
        return f"""CASE
            WHEN {raw} RLIKE r'{COMMON_TIMESTAMP_PATTERN}' THEN {cast_expr}
            WHEN {raw} RLIKE r'{ISO_TIMESTAMP_PATTERN}' AND {is_valid_zone} THEN convert_timezone({zone}, 'UTC', {local_ts})
        END"""
    raise ValueError(f"no rule reads a JSON value as {sql_type}")
