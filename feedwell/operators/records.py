"""Parse the ``content`` of landing files into records. Shuffle-free, so it also works on streams.

Every function preserves the other input columns, so records can be traced to their source file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    is_valid_utf8,
    isnotnull,
    isnull,
    posexplode_outer,
    to_json,
    when,
)

from feedwell.feeds import Feed
from feedwell.functions import csv_text, json_text, text
from feedwell.operators.frames import with_columns_computed_once


def has_extension(extension: str) -> Column:
    """Check whether a file's ``path`` has the given extension (case-sensitive)."""
    return col("path").endswith(f".{extension}")


def by_extension(json_value: Column, csv_value: Column, txt_value: Column) -> Column:
    """Select the value matching the extension of ``path``, or null if it is unsupported."""
    return (
        when(has_extension("json"), json_value)
        .when(has_extension("csv"), csv_value)
        .when(has_extension("txt"), txt_value)
    )


def _non_blank_lines(content: Column) -> Column:
    return F.filter(text.split_on_newlines(content), lambda line: ~text.is_blank(line))


def _log_message(line: Column) -> Column:
    return json_text.to_json(text.strip(line).alias("log"))


def record_value(raw_record: Column, header: Column) -> Column:
    """Return the JSON for an array element, a CSV row keyed by its header, or a log line."""
    return by_extension(
        raw_record,
        to_json(csv_text.parse_record(header, raw_record)),
        _log_message(raw_record),
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse files into records, each with a JSON ``value`` and a zero-based position (``place``).

    Depending on the extension, a record is a JSON array element of any type; a CSV row, as strings
    keyed by that file's header; or a non-blank line, as ``{"log": line}``. A file with invalid
    UTF-8 or a malformed JSON array yields a single row with a ``problem`` and a null value.
    """
    content = col("content")
    raw_record = col("_part")
    elements = json_text.array_elements(content)
    raw_records = by_extension(
        elements, csv_text.data_rows(content), _non_blank_lines(content)
    )
    parsed = with_columns_computed_once(
        files,
        _parts=when(is_valid_utf8(content), raw_records),
        _header=when(has_extension("csv"), csv_text.parse_header(content)),
    )
    parse_error = when(is_valid_utf8(content), "malformed").otherwise("bad_utf8")
    validated = parsed.withColumn(
        "problem", when(isnull("_parts") & (content != ""), parse_error)
    )
    exploded = validated.select("*", posexplode_outer("_parts").alias("place", "_part"))
    value = record_value(raw_record, col("_header"))
    return exploded.where(isnotnull("place") | isnotnull("problem")).select(
        *files.drop("content").columns,
        "problem",
        col("place").cast("bigint"),
        when(raw_record.isNotNull(), value).alias("value"),
    )


def record_count() -> Column:
    """Return the number of records in a file's ``content``, or null if malformed or missing."""
    content = col("content")
    splitters = (json_text.array_elements, csv_text.data_rows, _non_blank_lines)
    return by_extension(*[array_size(split(content)) for split in splitters]).cast(
        "bigint"
    )


def filter_readable(records: DataFrame) -> DataFrame:
    """Drop the placeholder rows for unreadable or empty files."""
    return records.where(isnotnull("place")).drop("problem")


def extract_record_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Keep JSON object records and replace ``value`` with the feed's fields as strings."""
    objects = filter_readable(records).where(col("value").startswith("{"))
    parsed = with_columns_computed_once(
        objects, _record=json_text.parse_string_fields(col("value"), feed.fields)
    )
    fields = {
        field.name: json_text.as_text(col("_record")[field.name], field.dataType)
        for field in feed.fields
    }
    return parsed.withColumns(fields).drop("value", "_record")


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per ``line``."""
    return files.withColumn(
        "line", explode(text.split_on_newlines(col("content")))
    ).drop("content")


def remove_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop rows whose ``line`` is empty or contains only whitespace."""
    return lines.where(~text.is_blank(col("line")))


def to_log_fields(lines: DataFrame) -> DataFrame:
    """Trim each non-blank ``line`` and return it as ``log``."""
    return (
        remove_blank_lines(lines)
        .withColumn("log", text.strip(col("line")))
        .drop("line")
    )


def to_log_records(lines: DataFrame) -> DataFrame:
    """Trim each non-blank ``line`` and serialize it into ``value`` as ``{"log": line}``."""
    return (
        remove_blank_lines(lines)
        .withColumn("value", _log_message(col("line")))
        .drop("line")
    )
