"""Reassemble records from the pieces of a file that is read in parallel splits.

JSON files are split into pieces at each closing brace, and other files at each newline. Whether a
piece ends a record depends on the preceding pieces, but only through running counts of quotes and
unquoted brackets. The pieces up to each boundary form a *chunk* that can be parsed independently,
so no row is much larger than a record, and record positions do not depend on the input splits.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    instr,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    substr,
    translate,
    when,
)

from feedwell.functions import csv_text, json_text, text
from feedwell.functions.binding import bind_once
from feedwell.operators.frames import with_columns_computed_once
from feedwell.operators.ordered import OrderedGroups
from feedwell.operators.records import by_extension, has_extension, record_value
from feedwell.operators.skew import HotKeys, get_hot_key_threshold
from feedwell.session import get_shuffle_partitions

JSON_SEPARATOR = "}"
FILE_COLUMNS = ("event_id", "file_name", "path", "modified_at")
# Without this limit, an unclosed quote or bracket would collect the rest of the file into one row.
LARGEST_RECORD_BYTES = 1 << 27

_FILE_KEY = ["event_id"]
_TYPICAL_PIECE_BYTES = 100
_BYTE_ORDER_MARK_BYTES = 3


def numbered(pieces: DataFrame) -> DataFrame:
    """Add ``piece_no`` to order the pieces within a split. Must be called before any shuffle."""
    return pieces.withColumn("piece_no", monotonically_increasing_id())


def _count_characters(column: Column, characters: str) -> Column:
    return octet_length(column) - octet_length(translate(column, characters, ""))


def _with_quote_state(pieces: DataFrame) -> DataFrame:
    """Flag whether each piece ends within quotes when it starts ``outside`` or ``inside`` them."""
    piece = col("piece")
    is_json = has_extension("json")
    is_csv = has_extension("csv")
    quotes_and_brackets = regexp_replace(piece, r'(?s)(?:\\.?|[^"\[\]{\\]++)++', "")
    marked = pieces.withColumn(
        "marks", when(is_json, quotes_and_brackets).otherwise("")
    )
    has_odd_quotes = _count_characters(col("marks"), '"') % 2 == 1
    has_csv_quote = is_csv & piece.contains('"')
    quote_prefixed = concat(lit('"'), piece)
    return marked.withColumns(
        {
            "outside": when(
                has_csv_quote, csv_text.has_unclosed_quote(piece)
            ).otherwise(has_odd_quotes),
            "inside": when(
                has_csv_quote, csv_text.has_unclosed_quote(quote_prefixed)
            ).otherwise(~has_odd_quotes),
            "bytes": octet_length(piece) + 1,
        }
    )


def _group_into_chunks(pieces: DataFrame, large_files: HotKeys) -> DataFrame:
    outside = col("outside")
    inside = col("inside")
    toggle_count = col("turns")
    quote_toggle = (outside & ~inside).cast("int")
    # A line whose final quote state is independent of its initial state, e.g. '5" disk', resets the parity.
    correction = when(outside == inside, outside.cast("int") - toggle_count)
    delimiters = concat(
        when((toggle_count - quote_toggle) % 2 == 1, '"').otherwise(""),
        "marks",
        lit("}"),
    )
    brackets = regexp_replace(delimiters, '"[^"]*+"?', "")
    depth_delta = when(
        has_extension("json"),
        _count_characters(brackets, "[{") - _count_characters(brackets, "]}"),
    )
    is_unquoted = pmod(toggle_count + coalesce("correction", lit(0)), lit(2)) == 0
    is_chunk_end = is_unquoted & (coalesce("depth", lit(1)) == 1)

    ordered_pieces = (
        OrderedGroups.around(
            large_files,
            _with_quote_state(pieces),
            _FILE_KEY,
            ["split_start", "piece_no"],
        )
        .running(totals={"turns": quote_toggle, "through": col("bytes")})
        .running(totals={"depth": depth_delta}, latest={"correction": correction})
        .running(
            totals={"ended": is_chunk_end.cast("int")},
            latest={"end": when(is_chunk_end, col("through"))},
        )
    )
    within_size_limit = col("through") - coalesce("end", lit(0)) <= LARGEST_RECORD_BYTES
    chunk_no = (col("ended") - is_chunk_end.cast("int")).alias("chunk_no")
    chunk_pieces = sort_array(
        collect_list(when(within_size_limit, struct("through", "piece")))
    )["piece"]
    return ordered_pieces.rows.groupBy(*FILE_COLUMNS, chunk_no).agg(
        chunk_pieces.alias("pieces"),
        F.min(within_size_limit).alias("fits"),
        F.max(is_chunk_end).alias("is_ended"),
        F.min(col("file_size") - col("through")).alias("bytes_after"),
    )


def _parse_array_elements(content: Column) -> Column:
    """Parse a chunk's JSON array elements. Chunks after the first get a leading placeholder."""
    is_continuation = col("chunk_no") > 0
    is_ended = col("is_ended")
    array_json = concat_ws(
        "", when(is_continuation, "[{}"), content, when(is_ended, "}]")
    )
    # Fast path: nearly every chunk is a comma and one object, which needs validation but no splitting.
    is_single_object = (
        is_continuation & is_ended & content.rlike(r"\A[ \t\n\r]*+,[ \t\n\r]*+\{")
    )
    object_json = concat(substr(content, instr(content, "{")), lit(JSON_SEPARATOR))
    placeholder = lit("{}")
    validated = bind_once(
        object_json,
        lambda obj: when(json_text.is_bare_object(obj), array(placeholder, obj)),
    )
    return when(is_single_object, validated).otherwise(
        bind_once(array_json, json_text.array_elements)
    )


@cache
def _parts() -> Column:
    content = col("content")
    single_record = array_remove(array(content), "")
    csv_rows = when(content.contains('"'), csv_text.rows(content)).otherwise(
        single_record
    )
    log_lines = when(text.is_blank(content), array()).otherwise(single_record)
    return by_extension(_parse_array_elements(content), csv_rows, log_lines)


def _parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse each chunk into raw records (``parts``), a CSV ``header`` and any error (``flaw``)."""
    content = col("content")
    parts = col("parts")
    is_json = has_extension("json")
    is_first = col("chunk_no") == 0
    is_ended = col("is_ended")
    json_content = when(is_json, array_join("pieces", JSON_SEPARATOR))
    assembled = chunks.withColumn(
        "content", json_content.otherwise(array_join("pieces", "\n"))
    )
    parsed = with_columns_computed_once(assembled, parts=_parts())

    is_header = has_extension("csv") & is_first
    remaining_parts = F.slice(parts, 2, array_size(parts))
    # The reader drops a separator at the very end of a file, so detect it from the file size.
    ends_with_brace = col("bytes_after").isin(0, _BYTE_ORDER_MARK_BYTES)
    parse_error = (
        when(~col("fits"), "oversized_record")
        .when(~has_extension("txt") & ~is_valid_utf8(content), "bad_utf8")
        .when(is_json & (parts.isNull() | (~is_ended & ends_with_brace)), "malformed")
    )
    return parsed.select(
        *FILE_COLUMNS,
        "chunk_no",
        when(is_header | (is_json & ~is_first), remaining_parts)
        .otherwise(parts)
        .alias("parts"),
        when(is_header, csv_text.parse_header(content)).alias("header"),
        parse_error.alias("flaw"),
        (~is_json | ~is_ended).alias("may_end_file"),
    )


def _find_large_files(files: DataFrame) -> HotKeys:
    """Find files large enough to distribute across tasks. A size filter usually rules them all out."""
    size = col("file_size")
    candidates = files.where(
        size > get_hot_key_threshold(files.sparkSession) * _TYPICAL_PIECE_BYTES
    )
    if candidates.isEmpty():
        return HotKeys({}, get_shuffle_partitions(files.sparkSession))
    return HotKeys.find(files, _FILE_KEY, weight=size / _TYPICAL_PIECE_BYTES)


def parse_piece_records(pieces: DataFrame, files: DataFrame) -> DataFrame:
    """Parse ``numbered`` pieces into records, as ``parse_file_records`` does for whole files.

    Every file yields at least one row, with a null ``value`` if necessary. ``files`` provides each
    file's ``event_id`` and ``file_size``, which are used to distribute large files across tasks.
    """
    large_files = _find_large_files(files)
    if not large_files:
        # Parsing is expensive per byte, so set the partition count to prevent size-based coalescing.
        pieces = pieces.repartition(
            get_shuffle_partitions(pieces.sparkSession), *_FILE_KEY
        )
    chunks = OrderedGroups.around(
        large_files,
        _parse_chunks(_group_into_chunks(pieces, large_files)),
        _FILE_KEY,
        ["chunk_no"],
    )
    counted = chunks.running(
        totals={"records": array_size("parts")},
        latest={"names": col("header")},
        greatest={"worst": col("flaw"), "is_complete": col("may_end_file")},
    )
    file_error = coalesce("worst", when(~col("is_complete"), "malformed"))
    exploded_parts = posexplode_outer(when(file_error.isNull(), col("parts"))).alias(
        "index", "part"
    )
    records = counted.rows.select("*", exploded_parts)
    part = col("part")
    return records.where(part.isNotNull() | (col("chunk_no") == 0)).select(
        *FILE_COLUMNS,
        file_error.alias("problem"),
        (col("records") - array_size("parts") + col("index")).alias("place"),
        when(part.isNotNull(), record_value(part, col("names"))).alias("value"),
    )
