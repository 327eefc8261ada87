"""Arrow batches in, Arrow batches out: the frame of every operator that runs NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              rows_of: Callable[[list, list], dict[str, list]]) -> DataFrame:
    """One output row per document: ``rows_of(ids, texts)`` returns the output columns of a batch.

    Only the id and the text are read, so other columns of ``docs`` never
    clash with the output. Texts arrive as str, or None for null.
    """
    fields = _arrow_schema(docs, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = rows_of(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in fields], schema=fields)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def _arrow_schema(docs: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def hash_fraction(*cols) -> Column:
    """A repeatable number in [0, 1) from the values of ``cols``, the same at every partitioning."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / F.lit(float(1 << 30))
