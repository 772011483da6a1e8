"""Helpers for running Python on executors over size-bounded Arrow batches."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import rollcall
from rollcall.functions.columns import quoted
from rollcall.llm.tables import text_or_empty
from rollcall.sources.files import resolve_hadoop_path
from rollcall.sources.scratch import new_scratch_path

# Keep slices small: per-byte numeric arrays use many times the memory of the source text.
_SLICE_BYTES = 1024 * 1024

_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, which may not have it installed."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(rollcall.__file__).parent
    if app_id in _shipped_applications or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            name = module.relative_to(package_dir.parent).as_posix()
            archive.writestr(name, module.read_bytes())
    file_system, path = resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, 'library')}.zip"
    )
    stream = file_system.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
    _shipped_applications.add(app_id)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str] | None = None,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Return the `keep` columns (default: all) plus those `compute` derives from `input_cols`.

    Does not shuffle. Computed columns replace existing columns of the same name. Nulls in an input
    column named `text` are passed to `compute` as empty strings.
    """
    ship_library(df.sparkSession)
    computed_schema = StructType.fromDDL(schema)
    keep_cols = (
        (df if keep is None else df.select(*keep)).drop(*computed_schema.names).columns
    )
    input_df = df.select(
        *map(quoted, keep_cols),
        *(text_or_empty() if name == "text" else name for name in input_cols),
    )
    input_df = input_df.toDF(
        *(f"_{position}" for position in range(len(keep_cols) + len(input_cols)))
    )
    output_schema = StructType(
        input_df.schema.fields[: len(keep_cols)] + computed_schema.fields
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in slice_by_size(batch.column(len(keep_cols))):
                columns = batch[chunk_slice].columns
                computed = compute(*columns[len(keep_cols) :])
                yield pa.record_batch(
                    [*columns[: len(keep_cols)], *computed], names=output_schema.names
                )

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *keep_cols, *computed_schema.names
    )


def slice_by_size(values: pa.Array | pa.ChunkedArray) -> list[slice]:
    """Return slices of about a million text bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], key: str, max_bytes: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Yield the rows for each value of an integer `key`, from batches sorted by that key.

    This has much lower per-group overhead than a grouped map. A group that exceeds `max_bytes` at
    a batch boundary is yielded in multiple chunks.
    """
    chunks: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(
            np.append(len(keys) > 0, keys[1:] != keys[:-1])
        ).tolist()
        for start, end in pairwise([*starts, len(keys)]):
            if chunks and (
                keys[start] != current_key
                or sum(chunk.nbytes for chunk in chunks) > max_bytes
            ):
                yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
                chunks = []
            current_key = keys[start]
            chunks.append(batch[start:end])
    if chunks:
        yield pa.concat_batches(chunks)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `sizes` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(
    values: pa.Array | np.ndarray, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Pack `values` into a binary array, one element per segment or, without `sizes`, per value."""
    offsets = np.arange(len(values) + 1) if sizes is None else sizes_to_offsets(sizes)
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(values.view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def flatten_binary_values(
    binaries: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Concatenate string or binary values, which must be non-null, into one array of `dtype`."""
    combined = (
        binaries.combine_chunks() if isinstance(binaries, pa.ChunkedArray) else binaries
    )
    joined = pc.binary_join(
        to_list_array(combined.cast(pa.binary()), [len(combined)]), b""
    )
    return np.frombuffer(joined.buffers()[2] or b"", dtype)
