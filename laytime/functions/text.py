"""Strict parsing of text and JSON values.

Spark's built-in casts are lenient: they trim whitespace, accept ``7d`` and ``NaN`` as doubles, and stop
reading JSON after the first value. External records are validated against a strict grammar instead.
"""

import re

from pyspark.sql import DataFrame

from laytime.functions.numbers import is_finite

JSON_NULL = "null:"

# Matches a string (even if unterminated), or a number, boolean or null that is not in key position.
_JSON_SCALAR = (
    r'(?s)"((?:[^"\\]++|\\.?)*+)"?'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null)(?!\s*+:)"
)
_INTEGER = r"[+-]?[0-9]++"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def string_literal(value: str) -> str:
    """Return a SQL literal for an arbitrary string, such as a data value, hex-encoded to prevent SQL injection."""
    return f"string(X'{value.encode().hex()}')"


def parse_text_value(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``, yielding null if it does not match that type's format."""
    if data_type == "string":
        return text
    return rf"IF({text} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z', {_safe_cast(text, data_type)}, NULL)"


def json_value(field: str, data_type: str) -> str:
    """Decode a ``with_json_object`` field as 'string', 'double' or 'int'; null on mismatch. 12.0 is a valid int."""
    if data_type == "string":
        return f"IF(startswith({field}, ':'), substr({field}, 2), NULL)"
    literal = f"substring_index({field}, ':', 1)"
    number = _safe_cast(literal, "double")
    if data_type == "int":
        number = f"IF({_is_integral(literal)}, try_cast({number} AS int), NULL)"
    return f"IF(contains('-0123456789', left({field}, 1)), {number}, NULL)"


def json_array_length(field: str) -> str:
    """Return an expression for the length of a ``with_json_object`` field; null if it is not an array."""
    return f"IF(startswith({field}, '['), json_array_length({field}), NULL)"


def with_json_object(df: DataFrame, text: str, fields: str) -> DataFrame:
    """Parse ``fields`` from ``text`` into a ``document`` column; null unless the text is exactly one JSON object.

    ``fields`` declares each field as ``name: string`` or ``name: struct<...>``. Duplicate keys use the last value.

    Direct parsing would round numbers and conflate null with missing. Every scalar is therefore first rewritten
    as a type-tagged string that preserves its source text: ``"text"`` as ``":text"``, and ``1.50`` or ``null`` as
    ``"1.50:"`` or ``"null:"``. Arrays and objects are returned as JSON strings.

    The text is parsed as the first element of an array whose second element is an end marker holding the
    text's hash. Leading or trailing content, or an incomplete object, prevents the parser from reaching it.
    """
    tagged = f"""regexp_replace({text}, r'{_JSON_SCALAR}', '"$2:$1"')"""
    wrapped = f"""concat('{{"wrapped_text":[', {tagged}, ',{{"end_marker":', xxhash64({text}), '}}]}}')"""
    tagged_fields = re.sub(r"`?(\w+)`?:", r"`:\1`:", fields)
    schema = f"wrapped_text array<struct<{tagged_fields}, end_marker: string>>"
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    is_valid = f"size(_parsed.wrapped_text) = 2 AND get(_parsed.wrapped_text, 1).end_marker = string(xxhash64({text}))"
    document = (
        f"CAST(get(_parsed.wrapped_text, 0) AS struct<{fields}, end_marker: string>)"
    )
    return df.selectExpr(
        "*", f"from_json({wrapped}, '{schema}', {options}) AS _parsed"
    ).selectExpr(*df.columns, f"IF({is_valid}, {document}, NULL) AS document")


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that downstream steps reuse these columns instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a record once for every field tested. Filters are not pushed through a generator.
    """
    return df.selectExpr("inline(array(struct(*)))")


def _is_integral(literal: str) -> str:
    """Check whether a JSON number literal is integral: no nonzero fractional digits after applying its exponent."""
    mantissa = f"regexp_extract({literal}, '[0-9.]++', 0)"
    num_digits = f"length(rtrim('0', replace({mantissa}, '.')))"
    exponent = f"double(coalesce(regexp_substr({literal}, '(?<=[eE]).++'), '0'))"
    decimal_position = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    return f"({literal} NOT RLIKE '[.eE]' OR {num_digits} <= greatest(0, {decimal_position}))"


def _safe_cast(value: str, data_type: str) -> str:
    """Return a cast that yields null for out-of-range values, including doubles that overflow to infinity."""
    cast = f"try_cast({value} AS {data_type})"
    return _null_unless(cast, is_finite("it")) if data_type == "double" else cast


def _null_unless(value: str, predicate: str) -> str:
    """Return ``value`` if ``predicate`` holds, else null. The value is evaluated once and bound to ``it``."""
    return f"get(filter(array({value}), it -> {predicate}), 0)"
