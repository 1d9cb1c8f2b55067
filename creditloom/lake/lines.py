"""Parse raw JSON lines into typed events, tagging invalid lines with a rejection reason.

All transformations are stateless and shuffle-free, so they work for both batch and streaming input.
"""

from pyspark.sql import DataFrame

from creditloom.functions import columns, literal, names_where, one_of
from creditloom.functions.json_values import is_missing, raw_type, cast_raw_value
from creditloom.sources.schemas import Topic, to_ddl

# Columns whose JSON key differs from their name.
JSON_KEYS = {"ts": "timestamp"}
STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# Spark stops parsing after the first JSON value, so wrap each line in an array that ends with its checksum (`seal`).
# A line cannot contain its own hash, so if the checksum is the second element, the line was exactly one value.
LINE_CHECKSUM = "sha2(line_text, 256)"
LINE_WITH_CHECKSUM = (
    f"""concat('[', line_text, ', {{"seal": "', {LINE_CHECKSUM}, '"}}]')"""
)
IS_SINGLE_JSON_OBJECT = (
    f"(get(parsed, 0) IS NOT NULL AND get(parsed, 1).seal <=> {LINE_CHECKSUM})"
)


def validate_lines(lines: DataFrame, topic: Topic) -> DataFrame:
    """Parse the topic's non-blank lines into typed columns, with the first failed check, if any, as `reason`.

    `line_text` is retained only for rejected lines.
    """
    rejection_rules = {
        "malformed": ["NOT is_object"],
        "missing_field": _missing_field_exprs(topic).values(),
        "bad_type": [f"{name} IS NULL" for name in topic.columns],
        "bad_value": [
            f"NOT {one_of(name, values)}" for name, values in topic.allowed.items()
        ],
    }
    cases = " ".join(
        f"WHEN {' OR '.join(checks)} THEN '{reason}'"
        for reason, checks in rejection_rules.items()
    )
    validated_df = _parse_lines(lines, topic).selectExpr(
        "*", f"{_evaluate_once(f'CASE {cases} END')} AS reason"
    )
    line_text_expr = "IF(reason IS NULL, NULL, line_text) AS line_text"
    return validated_df.selectExpr(
        "line_id", "topic", "delivery_date", "reason", line_text_expr, *topic.columns
    )


def select_valid_events(
    validated_df: DataFrame, topic: Topic, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return the events from lines that passed validation."""
    return validated_df.filter("reason IS NULL").select(
        "line_id", *topic.columns, *keep
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation and should be quarantined."""
    return validated_df.filter("reason IS NOT NULL").select(
        "line_id", "topic", "reason", "line_text"
    )


def parse_valid_events(lines: DataFrame, topic: Topic) -> DataFrame:
    return select_valid_events(validate_lines(lines, topic), topic)


def parse_lines_permissive(lines: DataFrame, topic: Topic) -> DataFrame:
    """Parse each JSON object on a best-effort basis, listing its missing and unreadable fields."""
    missing = _missing_field_exprs(topic)
    unreadable = {
        name: f"{name} IS NULL AND NOT {missing[name]}" for name in topic.columns
    }
    error_cols = columns(
        missing_fields=names_where(missing), unreadable_fields=names_where(unreadable)
    )
    return (
        _parse_lines(lines, topic)
        .filter("is_object")
        .select("line_id", *topic.columns, *error_cols)
    )


def _parse_lines(lines: DataFrame, topic: Topic) -> DataFrame:
    fields_ddl = to_ddl(
        {
            JSON_KEYS.get(name, name): raw_type(sql_type)
            for name, sql_type in topic.types.items()
        }
    )
    parse_expr = f"from_json({LINE_WITH_CHECKSUM}, 'array<struct<{fields_ddl}, seal string>>', {STRICT_JSON})"
    return (
        lines.filter(rf"topic = {literal(topic.name)} AND line_text RLIKE r'(?U)\S'")
        .selectExpr("*", f"{_evaluate_once(parse_expr)} AS parsed")
        .selectExpr(
            "*", f"{IS_SINGLE_JSON_OBJECT} AS is_object", "get(parsed, 0) AS raw"
        )
        .select(
            "*",
            *columns(
                {
                    name: cast_raw_value(_raw_field(name), sql_type)
                    for name, sql_type in topic.types.items()
                }
            ),
        )
    )


def _evaluate_once(expression: str) -> str:
    """Evaluate an expensive expression once per row. Spark would inline a plain alias into every filter on it."""
    return f"explode(array({expression}))"


def _raw_field(name: str) -> str:
    return f"raw.`{JSON_KEYS.get(name, name)}`"


def _missing_field_exprs(topic: Topic) -> dict[str, str]:
    return {
        name: is_missing(_raw_field(name), sql_type)
        for name, sql_type in topic.types.items()
    }
