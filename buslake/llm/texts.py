"""Text utilities shared by the operators: column expressions and Arrow UDF helpers."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a per-element lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about `slice_bytes` bytes without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = [
        *np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def quoted(name: str) -> str:
    """Quote a column name with backticks so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def with_struct_fields(
    df: DataFrame, struct: Column, within: str | None = None
) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same name.

    If `within` is set, the fields of that struct column are used as the existing columns. The new
    struct is expanded with a generator so that downstream filters cannot make Spark evaluate it
    twice.
    """
    new_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    existing_names = df.schema[within].dataType.names if within else df.columns
    prefix = f"{within}." if within else ""
    passthrough_columns = [
        prefix + quoted(name)
        for name in existing_names
        if name.lower() not in new_names
    ]
    return df.select(*passthrough_columns, F.inline_outer(F.array(struct)))


def apply_text_udf(
    text: Column, func_factory: Callable[[], Callable[[str], tuple]], schema: str
) -> Column:
    """Apply a Python function to each text and return a struct column with the DDL `schema`.

    `func_factory` runs once per task and returns that function, so automata and caches are built
    once. Texts are converted to Python objects one slice at a time to bound worker memory. Null
    text is treated as empty.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for texts in batches:
            func = func or func_factory()
            for batch_slice in iter_batch_slices(texts):
                yield pa.array(
                    [func(value) for value in texts[batch_slice].to_pylist()],
                    arrow_type,
                )

    return F.arrow_udf(process_batches, result_schema)(null_to_empty(text))


class BoundedCache(dict):
    """Memoize a single-argument function, clearing the cache when it reaches `limit` entries."""

    def __init__(self, function: Callable, limit: int):
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value
