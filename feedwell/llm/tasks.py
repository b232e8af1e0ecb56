"""Run vectorized functions over corpus texts on Spark and join the results back to their rows."""

import shutil
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwell.llm.sieve import BloomFilter
from feedwell.llm.texts import to_list_array, slice_by_size
from feedwell.operators.frames import with_columns_computed_once, is_broadcastable

# Vectorized code needs tens of times its input size in memory, so texts go in small chunks.
BATCH_BYTES = 1 << 20
_ROW_BYTES = 256
_NUMBERS_PER_ROW = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_PACKAGE_UPLOAD_LOCK = threading.Lock()

# A chunk of rows: the text column, followed by any extra columns.
type Piece = Sequence[pa.Array]
type Columns = Sequence[pa.Array | np.ndarray | Sequence]


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    stem = Path(SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-tasks")
    with _PACKAGE_UPLOAD_LOCK:
        if _PACKAGE_DIR.is_dir() and not stem.with_suffix(".zip").exists():
            archive = shutil.make_archive(
                str(stem), "zip", _PACKAGE_DIR.parent, _PACKAGE_DIR.name
            )
            spark.sparkContext.addPyFile(archive)


def share[T](rows: DataFrame, model: T) -> Broadcast[T]:
    """Broadcast a model to every Python worker. Its size must be bounded by its parameters."""
    return rows.sparkSession.sparkContext.broadcast(model)


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that is not a substring of any existing column name."""
    name = "_scratch"
    while any(name in column.lower() for column in rows.columns):
        name += "_"
    return name


def _inputs(further: Sequence[Column | str]) -> list[Column]:
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    return [
        text,
        *(col(column) if isinstance(column, str) else column for column in further),
    ]


def _split_batch(columns: Sequence[pa.Array], max_bytes: int) -> Iterator[Piece]:
    sizes = pc.binary_length(columns[0]).to_numpy().astype(np.int64) + _ROW_BYTES
    for rows in slice_by_size(sizes, max_bytes):
        yield [column[rows] for column in columns]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def annotate(
    docs: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *further: Column | str,
    piece_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns returned by ``compute(texts, *further)``, each with one value per text."""
    prepare(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    @arrow_udf(result_schema)
    def annotate_batch(*columns: pa.Array) -> pa.Array:
        results = (compute(*chunk) for chunk in _split_batch(columns, piece_bytes))
        return pa.concat_arrays(
            [_to_record_batch(r, arrow_schema).to_struct_array() for r in results]
        )

    temp_col = unused_column_name(docs)
    annotated_df = with_columns_computed_once(
        docs, **{temp_col: annotate_batch(*_inputs(further))}
    )
    return annotated_df.withColumns(
        {field: col(temp_col)[field] for field in result_schema.names}
    ).drop(temp_col)


def scan(
    docs: DataFrame,
    compute: Callable[[Iterator[Piece]], Iterable[Columns]],
    schema: str,
    *further: Column | str,
    piece_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each partition's chunks and return the rows it produces."""
    prepare(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_batch(batch.columns, piece_bytes)
        )
        return (_to_record_batch(columns, arrow_schema) for columns in compute(chunks))

    inputs = [column.alias(f"input_{n}") for n, column in enumerate(_inputs(further))]
    return docs.select(*inputs).mapInArrow(process_partition, schema)


def sum_over_partitions(
    docs: DataFrame,
    compute: Callable[[Iterator[Piece]], np.ndarray],
    size: int,
    *further: Column | str,
    piece_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Sum one vector per partition via a shuffle, so the driver collects only ``size`` values.

    Vectors are shuffled in blocks because per-row overhead far exceeds the cost of one value.
    """

    def compute_blocks(chunks: Iterator[Piece]) -> Iterator[Columns]:
        vector = compute(chunks)
        starts = np.arange(0, size, _NUMBERS_PER_ROW)
        is_nonzero = np.logical_or.reduceat(vector != 0, starts)
        yield starts[is_nonzero], to_list_array(np.append(starts, size), vector).filter(
            is_nonzero
        )

    blocks_df = scan(
        docs,
        compute_blocks,
        "start int, block array<double>",
        *further,
        piece_bytes=piece_bytes,
    )
    entries_df = blocks_df.repartition("start").select("start", posexplode("block"))
    starts, positions, values = (
        entries_df.groupBy("start", "pos").agg(F.sum("col")).toArrow().columns
    )
    total = np.zeros(size)
    total[starts.to_numpy() + positions.to_numpy()] = values.to_numpy()
    return total


def document_key() -> Column:
    """Build a join key from id and text hash, so duplicate texts do not create a hot key."""
    return concat_ws(":", col("doc_id").cast("string"), xxhash64("text").cast("string"))


def _might_contain_key(key: Column, keys: DataFrame, count: int) -> Column:
    """Test ``key`` against a Bloom filter of the single-column DataFrame ``keys``.

    False positives are possible. Only hashes are sent to Python.
    """
    prepare(keys.sparkSession)
    bloom_filter = share(
        keys, BloomFilter.of(keys.select(xxhash64(keys[0].cast("string"))), count)
    )

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[bloom_filter.value.passing(hashes.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    return might_contain(xxhash64(key.cast("string")))


def join_findings(
    docs: DataFrame, key: Column, findings_df: DataFrame, size: int, how: str
) -> DataFrame:
    """Join documents to materialized findings, matching ``key`` to the findings' first column.

    ``size`` is the number of small values in the findings. Small findings are broadcast. Otherwise
    only documents that pass a ``BloomFilter`` of the join keys are shuffled, and a shuffle hash
    join avoids sorting their texts.
    """
    key_col = unused_column_name(docs) + "key"
    findings_df = findings_df.withColumnRenamed(findings_df.columns[0], key_col)
    if is_broadcastable(size):
        return docs.join(broadcast(findings_df), key == col(key_col), how).drop(key_col)
    may_match = _might_contain_key(key, findings_df.select(key_col), size)
    joined_df = docs.where(may_match).join(
        findings_df.hint("shuffle_hash"), key == col(key_col), how
    )
    if how in ("left", "left_anti"):
        joined_df = joined_df.unionByName(
            docs.where(~may_match), allowMissingColumns=True
        )
    return joined_df.drop(key_col)
