"""Column helpers and an Arrow UDF wrapper that processes texts in size-bounded slices."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

from ranktide.llm.arrays import bounded_slices

SLICE_BYTES = 2**19
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(column: str | Column) -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    value = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(value.cast("string"), lit("")))


def text_digest(column: str | Column) -> Column:
    """Return a 128-bit hash to use as a join or grouping key in place of the full text."""
    return unhex(substring(sha2(sanitize_text(column), 256), 1, 32))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting any with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: struct_df[temp_col][field] for field in fields}
    ).drop(temp_col)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes``, never splitting an individual text."""
    for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), slice_bytes):
        yield texts[row_slice]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a size.

    Text batches reach Spark's 64 MiB default, and each task holds several copies off-heap.
    """
    spark.conf.set(ARROW_BATCH_BYTES, spark.conf.get(ARROW_BATCH_BYTES, "4000000"))


def map_texts(
    column: str | Column,
    kernel_factory: Callable[[], Kernel],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to a value using a kernel that ``kernel_factory`` creates once per task."""
    limit_arrow_batches(SparkSession.active())

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, text_slices(texts, slice_bytes))
        # Release unused Arrow memory, since the Python worker is reused across tasks.
        pa.default_memory_pool().release_unused()

    # Kernels are deterministic, but Catalyst would otherwise inline the UDF into every filter on it.
    kernel_udf = arrow_udf(
        apply_kernel, from_arrow_type(return_type)
    ).asNondeterministic()
    return kernel_udf(sanitize_text(column))
