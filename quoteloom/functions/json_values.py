"""Strict JSON parsing with Spark's built-in parser.

By default, `from_json` accepts trailing text after the first value and, for duplicate keys, keeps an earlier
value if the last one has the wrong type. The functions here handle both cases. A well-formed flat object,
which covers nearly every message, is still parsed only once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    ltrim,
    octet_length,
    schema_of_variant,
    struct,
    substring,
    transform,
    when,
)

from quoteloom.functions.columns import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}

# Variant types accepted for each numeric column type.
_VARIANT_TYPE_PATTERNS = {"bigint": "^BIGINT", "double": "^(BIGINT|DECIMAL|DOUBLE)"}

# Non-numeric JSON types, keyed by first character and by variant type prefix.
_KIND_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_KIND_BY_VARIANT = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def with_json(
    df: DataFrame, output_column: str, text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Parse `text` into the struct `output_column`, with `json_kind` and the top-level `fields` (name to type).

    `json_kind` is object, array, string, number, boolean or null if the text is exactly one standard
    JSON value, and SQL NULL otherwise. A field is null if it is missing, null or of the wrong
    type, or if the text is not an object. String and variant fields accept any value.
    """
    parsed = col(output_column)
    is_valid_flat_object = (
        parsed.isNotNull() & parsed["_flawed"].isNull() & _ends_at_first_brace(text)
    )
    flat_object = _build_json_struct(
        lit("object"), {field: parsed[field] for field in fields}
    )
    parsed_df = df.withColumn(output_column, _parse(text, fields))
    validated_df = parsed_df.withColumn(
        output_column,
        when(is_valid_flat_object, flat_object).otherwise(
            _validate_json(text, parsed, fields)
        ),
    )
    return validated_df.withColumn(
        output_column, with_pushdown_barrier(col(output_column))
    )


def variant_kind(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null."""
    return _kind_by_prefix(schema_of_variant(value), _KIND_BY_VARIANT)


def variant_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_integer(value: Column) -> Column:
    """Return the variant's value if it is a 64-bit JSON integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _parse(text: Column, fields: Mapping[str, str]) -> Column:
    schema = ", ".join(
        f"`{name}` {column_type}"
        for name, column_type in {**fields, "_flawed": "string"}.items()
    )
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _build_json_struct(kind: Column, values: Mapping[str, Column]) -> Column:
    return struct(
        kind.alias("json_kind"), *(value.alias(name) for name, value in values.items())
    )


def _ends_at_first_brace(text: Column) -> Column:
    """Check that the only closing brace is the last byte, which rules out trailing text."""
    all_but_last = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    return text.endswith("}") & ~all_but_last.contains("}")


def _validate_json(text: Column, parsed: Column, fields: Mapping[str, str]) -> Column:
    """Validate the whole text, and keep a numeric field only if its key's last value has the expected type."""

    def build_record(json_info: Column) -> Column:
        values = {}
        for name, column_type in fields.items():
            is_valid = json_info["kind"] == "object"
            if column_type in _VARIANT_TYPE_PATTERNS:
                is_valid &= schema_of_variant(json_info["last"][name]).rlike(
                    _VARIANT_TYPE_PATTERNS[column_type]
                )
            values[name] = when(is_valid, parsed[name])
        return _build_json_struct(json_info["kind"], values)

    kind = when(
        _is_single_json_value(text),
        _kind_by_prefix(ltrim(text, lit(" \t\r\n")), _KIND_BY_FIRST_CHAR),
    )
    last_values = _parse(text, dict.fromkeys(fields, "variant"))
    return _evaluate_once(
        struct(kind.alias("kind"), last_values.alias("last")), build_record
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that `text` parses both as an array element and as an object value; trailing text fails at least one."""

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        document = concat(
            lit('{"value":' + prefix), text, lit(suffix + ',"complete":true}')
        )
        return _parse(document, {"complete": "boolean"})["complete"]

    return parses_when_wrapped("[", "]") & parses_when_wrapped("", "")


def _kind_by_prefix(text: Column, kinds: Mapping[str, str]) -> Column:
    return coalesce(
        *(when(text.startswith(prefix), kind) for prefix, kind in kinds.items()),
        lit("number"),
    )


def _evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    return transform(array(value), function)[0]
