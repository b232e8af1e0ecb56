"""RFC 4180 CSV parsing that resolves columns from each file's header.

Spark's CSV reader binds columns by position, cannot distinguish empty fields from missing ones and
drops whitespace-only lines. Landing files reorder and omit columns, and validation treats empty
and missing values differently, so the files are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    create_map,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    transform,
    transform_values,
    when,
)

from feedwell.functions.binding import bind_once
from feedwell.functions.text import normalize_newlines

# An opening quote is only recognized at the start of a field. An unclosed quote is literal text.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]+|"")*+)"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,\n]*+"
_ROW_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _fields(row: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(row, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(row.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(row, ",")
    )


def _column_positions(names: Column) -> Column:
    def last_index_of(name: Column) -> Column:
        return (size(names) - array_position(reverse(names), name)).cast("int")

    distinct_names = array_distinct(names)
    sequential_indices = when(
        size(distinct_names) == size(names), sequence(lit(0), size(names) - 1)
    )
    return map_from_arrays(
        distinct_names,
        sequential_indices.otherwise(transform(distinct_names, last_index_of)),
    )


def _has_header(content: Column) -> Column:
    return content.rlike(r"\A[^\r\n]")


def parse_header(content: Column) -> Column:
    """Parse a file's header into a map from column name to index.

    Duplicate names resolve to the last occurrence. An empty first line yields an empty map.
    """
    header_row = regexp_extract(normalize_newlines(content), rf"\A{_ROW_PATTERN}", 0)
    return when(
        _has_header(content), bind_once(_fields(header_row), _column_positions)
    ).otherwise(create_map())


def rows(content: Column) -> Column:
    """Split a file into its non-empty rows. A quoted field may span lines."""
    return regexp_extract_all(normalize_newlines(content), lit(_ROW_PATTERN), 0)


def data_rows(content: Column) -> Column:
    """Return the file's ``rows``, excluding the header."""
    return F.filter(rows(content), lambda _, index: (index > 0) | ~_has_header(content))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a row ends inside a quoted field."""
    return line.rlike(
        rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+"(?:[^"]+|"")*+\z'
    )


def parse_record(column_indices: Column, row: Column) -> Column:
    """Parse a row into a map from column name to value, using the indices from ``parse_header``.

    Values are unquoted but otherwise unchanged. Missing fields are null; extra fields are dropped.
    """

    def map_by_name(fields: Column) -> Column:
        return transform_values(column_indices, lambda _, index: get(fields, index))

    return bind_once(_fields(row), map_by_name)
