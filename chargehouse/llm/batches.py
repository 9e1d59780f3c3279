"""Apply vectorised functions to text columns in size-limited Arrow batches.

Within a task, the values of many texts are stored in one flat array. An offsets array holds the
start index of each text's values, followed by the end index of the last text.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BatchResults = Mapping[str, pa.Array | np.ndarray | list]
BatchFunction = Callable[[pa.Array], BatchResults]

_SLICE_BYTES = 2**20
_SLICE_ROWS = 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _SLICE_BYTES


def map_text_batches(
    docs: DataFrame, schema: str, make_batch_fn: Callable[[], BatchFunction]
) -> DataFrame:
    """Apply `map_column_batches` to the `text` column."""
    return map_column_batches(docs, col("text").cast("string"), schema, make_batch_fn)


def map_column_batches(
    df: DataFrame,
    input_col: Column,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns of `schema`, computed from a string or binary `input_col` without a shuffle.

    `make_batch_fn` is called once per task. The function it returns receives complete texts, with
    nulls replaced by empty values, and must return one value per text for each output column.

    Spark holds several copies of each batch it sends to Python, so this sets the session's Arrow
    batch size limit to a few megabytes unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def analyse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for texts in iter_slices(batch):
                results = batch_fn(texts)
                columns = [
                    _to_arrow_array(results[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    result_col = analyse_texts(input_col)
    return df.withColumns({name: result_col[name] for name in result_type.names})


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield size-limited slices, with null as empty. An oversized text gets its own slice."""
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_rows = (
            np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right") - 1 - start
        )
        length = min(max(max_rows, 1), _SLICE_ROWS)
        yield texts.slice(start, length)
        start += length


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array of any numeric type into one binary value per text."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array into one list per text."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**columns: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
