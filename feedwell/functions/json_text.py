"""Strict JSON parsing that preserves the original formatting of numbers.

Spark's JSON functions ignore text after the first value and reformat numbers: ``1e3`` becomes
``1000.0`` and ``12345678.5`` becomes ``1.23456785E7``. Either would change a validation result.
To avoid this, the input is parsed inside an array whose next element must be a sentinel, and
numbers are first wrapped in sentinel-delimited strings. Sentinels are stripped when a value is
read. Sentinel characters already in the input are escaped first, so producers cannot forge them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_size,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    transform_keys,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from feedwell.functions.binding import bind_once

# A Unicode noncharacter, reserved for internal use. The letter after it gives the marker type.
_SENTINEL = "\ufdd0"
_END = f"{_SENTINEL}z"
_NUMBER_OPENS = f"{_SENTINEL}o"
_NUMBER_CLOSES = f"{_SENTINEL}c"
_KEY_OPENS = f'"{_SENTINEL}k":'
_KEY_CLOSES = f',"{_SENTINEL}v"'
_INPUT_SENTINEL_PATTERN = rf"{_SENTINEL}|(?<!\\)(?:\\\\)*+\\u[fF][dD][dD]0"
_ANY_SENTINEL_PATTERN = rf'"?{_NUMBER_OPENS}|{_NUMBER_CLOSES}"?|{_KEY_OPENS}|{_KEY_CLOSES}|(?<={_SENTINEL})e'

_STRING_PATTERN = r'"(?:[^"\\]+|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Only a well-formed number that ends a value is wrapped, so malformed JSON stays invalid.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]+|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*(?:[,\]}}]|\z))'
)
# Matches any input with a number that Spark might reformat or parse slowly.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*(?:-0|-?[0-9]{19}|-?[0-9]+[.eE])"

# The parser has a fixed length limit on keys but not on values, so long keys are parsed as values.
_MAX_KEY_LENGTH = 40_000
_SHORT_STRING_PATTERN = r'"(?:[^"\\]|\\.){0,100}+"'
_NEXT_LONG_KEY_PATTERN = rf'\G((?:[^"]++|{_SHORT_STRING_PATTERN}|{_STRING_PATTERN}(?!\s*+:))*+)({_STRING_PATTERN})'
# Input up to this size cannot exceed the nesting depth that Spark can serialize back to JSON.
_MAX_SHALLOW_BYTES = 1800

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}
# Variants are built recursively, so limit the depth to avoid a stack overflow.
MAX_VARIANT_DEPTH = 1500


def _token_pattern(max_depth: int = 16) -> str:
    """Build a regex for a balanced span without top-level commas, or a single comma or bracket.

    Balanced spans are only matched up to ``max_depth`` levels of nesting.
    """
    plain_pattern = r'[^"\[\]{}]++'
    nested_pattern = "(?!)"
    for _ in range(max_depth):
        nested_pattern = (
            rf"[\[{{](?:{plain_pattern}|{_STRING_PATTERN}|{nested_pattern})*+[\]}}]"
        )
    return rf'(?:[^"\[\]{{}},]++|{_STRING_PATTERN}|{nested_pattern})++|[\[\]{{}},]'


def _may_contain_sentinel(text: Column) -> Column:
    return text.contains(_SENTINEL) | text.contains("\\uf") | text.contains("\\uF")


def _escape_for_parsing(text: Column) -> Column:
    """Escape existing sentinels and rewrite long keys as values, without affecting validity."""
    escaped = regexp_replace(text, _INPUT_SENTINEL_PATTERN, "$0e")
    rewritten = regexp_replace(
        escaped, _NEXT_LONG_KEY_PATTERN, f"$1{_KEY_OPENS}$2{_KEY_CLOSES}"
    )
    needs_escaping = (octet_length(text) > _MAX_KEY_LENGTH) | _may_contain_sentinel(
        text
    )
    return when(needs_escaping, rewritten).otherwise(text)


def _mark_numbers(text: Column) -> Column:
    return regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_OPENS}$2{_NUMBER_CLOSES}"'
    )


def _strip_sentinels(text: Column) -> Column:
    return when(
        text.contains(_SENTINEL), regexp_replace(text, _ANY_SENTINEL_PATTERN, "")
    ).otherwise(text)


def _parse_with_end_marker(
    text: Column, element_type: DataType | str, prefix: str = "", suffix: str = ""
) -> Column:
    """Parse the wrapped text and an end marker as an array; the marker is second for valid input."""
    array_json = concat(lit(f"[{prefix}"), text, lit(f'{suffix},{{"{_END}":true}}]'))
    schema = (
        f"array<{element_type}>"
        if isinstance(element_type, str)
        else ArrayType(element_type)
    )
    return from_json(array_json, schema, _STRICT_JSON_OPTIONS)


def _is_single_element(escaped: Column, prefix: str = "", suffix: str = "") -> Column:
    end_markers = _parse_with_end_marker(
        escaped, StructType().add(_END, BooleanType()), prefix, suffix
    )[_END]
    return end_markers.eqNullSafe(lit([None, True]))


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, of any size and depth.

    The parser scans it without materializing it, once as an object value and once as an array
    element. A comma-separated list could be valid in one of these positions, but never in both.
    """
    escaped = _escape_for_parsing(text)
    return _is_single_element(escaped, '{"":', "}") & _is_single_element(
        escaped, '{"":[', "]}"
    )


def is_bare_object(text: Column) -> Column:
    """Check in a single parse whether the text is exactly one JSON object with nothing before it."""
    return text.startswith("{") & _is_single_element(_escape_for_parsing(text))


def _parts(text: Column, open_bracket: str) -> Column:
    """Split valid JSON that starts with ``open_bracket`` into its raw top-level items, else null."""

    def to_depth_change(token: Column, index: Column) -> Column:
        delta = when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1)
        return struct(index.alias("place"), delta.alias("rise"))

    def split_on_top_level_commas(tokens: Column, depth_changes: Column) -> Column:
        def mark_separator(token: Column, index: Column) -> Column:
            prior_changes = F.filter(
                depth_changes, lambda change: change["place"] < index
            )
            depth = aggregate(
                prior_changes, lit(0), lambda acc, change: acc + change["rise"]
            )
            return when((token == ",") & (depth == 0), "\0").otherwise(token)

        return split(array_join(transform(tokens, mark_separator), ""), "\0")

    def split_tokens(tokens: Column) -> Column:
        depth_changes = F.filter(
            transform(tokens, to_depth_change),
            lambda change: change["rise"].isNotNull(),
        )
        return bind_once(
            depth_changes,
            lambda depth_changes: split_on_top_level_commas(tokens, depth_changes),
        )

    body = regexp_extract(text, r"(?s)\A\s*+.(.*)[\]}]", 1)
    parts = bind_once(regexp_extract_all(body, lit(_token_pattern()), 0), split_tokens)
    trimmed = transform(parts, lambda part: btrim(part, lit(" \t\n\r")))
    return when(
        text.rlike(rf"\A\s*+\{open_bracket}") & is_valid(text),
        array_remove(trimmed, ""),
    )


def array_elements(text: Column) -> Column:
    """Return the raw JSON of each element if the text is exactly one JSON array, else null."""
    return _parts(text, "[")


def object_keys(text: Column) -> Column:
    """Return the unescaped top-level keys if the text is exactly one JSON object, else null."""

    def get_keys_if_valid(parsed: Column) -> Column:
        is_well_formed = (array_size(parsed) == 2) & map_contains_key(
            get(parsed, 1), _END
        )
        return when(is_well_formed, map_keys(get(parsed, 0)))

    def extract_key(member: Column) -> Column:
        array_json = concat(
            lit("["), regexp_extract(member, _STRING_PATTERN, 0), lit("]")
        )
        return get(from_json(array_json, "array<string>", _STRICT_JSON_OPTIONS), 0)

    use_fast_path = (octet_length(text) <= _MAX_SHALLOW_BYTES) & ~_may_contain_sentinel(
        text
    )
    fast_path_keys = bind_once(
        _parse_with_end_marker(text, "map<string,string>"), get_keys_if_valid
    )
    return when(use_fast_path, fast_path_keys).otherwise(
        transform(_parts(text, "{"), extract_key)
    )


def filter_keys(
    text: Column, keys: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Filter a JSON object to the ``object_keys`` that match ``predicate``, preserving raw values."""
    matching_members = zip_with(
        keys, _parts(text, "{"), lambda key, member: when(predicate(key), member)
    )
    return concat(lit("{"), array_join(matching_members, ","), lit("}"))


def parse_variants(text: Column, schema: str = "variant") -> Column:
    """Parse valid JSON of at most ``MAX_VARIANT_DEPTH`` levels into variants for ``JsonValue``."""
    options = _STRICT_JSON_OPTIONS | {"maxNestingDepth": str(MAX_VARIANT_DEPTH)}
    return from_json(_mark_numbers(_escape_for_parsing(text)), schema, options)


def parse_string_fields(text: Column, schema: StructType) -> Column:
    """Parse a valid JSON object using a schema with string leaves, for use with ``as_text``."""
    escaped = _escape_for_parsing(text)
    marked = when(text.rlike(_LOSSY_NUMBER_PATTERN), _mark_numbers(escaped)).otherwise(
        escaped
    )
    return from_json(marked, schema, _STRICT_JSON_OPTIONS)


def as_text(parsed: Column, data_type: DataType) -> Column:
    """Strip sentinels from a parsed string, array or struct; null if the JSON type did not match.

    Each leaf holds the content of a JSON string, null for JSON null, or otherwise the JSON text.
    """
    if isinstance(data_type, ArrayType):
        return transform(parsed, _strip_sentinels)
    if isinstance(data_type, StructType):
        members = [
            as_text(parsed[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(parsed.isNotNull(), struct(*members))
    return _strip_sentinels(parsed)


def to_json(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, keeping null fields because routing depends on keys."""
    return F.to_json(struct(*columns), {"ignoreNullFields": "false"})


@dataclass(frozen=True)
class JsonValue:
    """A parsed JSON value of unknown type. A missing value is SQL null; a JSON null is not."""

    variant: Column

    def __getitem__(self, key: str) -> JsonValue:
        return JsonValue(try_variant_get(self.variant, f"$['{key}']", "variant"))

    def exists(self) -> Column:
        """Check whether the value is present. An explicit JSON null counts as present."""
        return self.variant.isNotNull()

    def members(self) -> Column:
        """Return an object as a map from key to variant; null for other types."""
        members = self.variant.try_cast("map<string,variant>")
        return transform_keys(members, lambda key, _: _strip_sentinels(key))

    def json(self) -> Column:
        """Serialize the value to JSON text."""
        return _strip_sentinels(F.to_json(self.variant))

    def text(self) -> Column:
        """Return the content of a JSON string, null for JSON null, or otherwise the JSON text."""
        return _strip_sentinels(self.variant.try_cast("string"))

    def kind(self) -> Column:
        """Return the type name: string, integer, float, boolean, array, object or null."""
        marked = F.to_json(self.variant)
        is_integer = marked.rlike(f"{_NUMBER_OPENS}-?[0-9]+{_NUMBER_CLOSES}")
        number_type = when(is_integer, "integer").otherwise("float")
        return (
            when(marked.startswith(f'"{_NUMBER_OPENS}'), number_type)
            .when(marked.startswith('"'), "string")
            .when(marked.startswith("{"), "object")
            .when(marked.startswith("["), "array")
            .when(marked == "null", "null")
            .when(marked.isNotNull(), "boolean")
        )
