"""Apply vectorized functions to the text in a DataFrame, in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import sizes_to_bounds

# Vectorized code needs about 40 bytes per character, so Arrow batches are sliced to limit memory.
SLICE_BYTES = 1 << 20
ROW_BYTES = 64


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with about `max_bytes` of text each. A longer text gets its own slice."""
    bounds = sizes_to_bounds(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches into slices by the byte size of `text`."""
    for batch in batches:
        for rows in iter_slices(batch["text"], max_bytes):
            yield batch[rows]


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF with one result per text. Only the text is sent to Python."""

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_slices(texts, max_bytes):
                yield func(texts[rows])

    # Mark as nondeterministic so that a filter on the result does not re-evaluate the UDF.
    return map_batches.asNondeterministic()(sanitize_text(text))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, quoting their names to handle special characters."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting input columns of the same name."""
    tmp_col = unique_column_name(df, "result")
    nested = df.withColumn(tmp_col, struct)
    fields = nested.schema[tmp_col].dataType.names
    return nested.withColumns({field: F.col(tmp_col)[field] for field in fields}).drop(
        tmp_col
    )


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` where `new_text` is not null, and update `n_chars` if present."""
    tmp_col = unique_column_name(docs, "new_text")
    updates = {"text": F.coalesce(tmp_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(tmp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumn(tmp_col, new_text).withColumns(updates).drop(tmp_col)
