"""Lookup joins with a checked broadcast side.

A materialized lookup table (checkpointed, so counting it is cheap) is
broadcast only after a count shows it fits the session's limit
(``kinoscope.broadcast.maxBytes``, 64 MiB by default). A lazily computed
side is left to adaptive execution, which broadcasts it only when the
measured size of its finished shuffle stage is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``. Sides beyond the limit
take a shuffle join, where adaptive execution splits hot-key partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinoscope.session import broadcast_limit_bytes

_ROW_OVERHEAD = 16


@dataclass(frozen=True)
class Size:
    rows: int
    bytes: int


def measure(table: DataFrame) -> Size:
    """Rows and an upper estimate of bytes, from one aggregate over ``table``."""
    strings = [f.name for f in table.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    fixed = 8 * (len(table.columns) - len(strings)) + 8 * len(strings) + _ROW_OVERHEAD
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs.append(F.sum(sum((F.coalesce(F.length(F.col(c)), F.lit(0)) for c in strings), F.lit(0))).alias("text")
                if strings else F.lit(0).alias("text"))
    row = table.agg(*aggs).first()
    rows = int(row["rows"])
    return Size(rows, rows * fixed + int(row["text"] or 0))


def fits_broadcast(table: DataFrame, size: Size | None = None) -> bool:
    size = size or measure(table)
    return size.bytes <= broadcast_limit_bytes(table.sparkSession)


def lookup_join(rows: DataFrame, table: DataFrame, on, how: str = "left",
                size: Size | None = None) -> DataFrame:
    """Joins ``rows`` to a lookup ``table``.

    With a measured ``size`` the table is broadcast when it fits the limit;
    without one the join is planned normally and adaptive execution decides
    from the real size at run time.
    """
    if size is not None and fits_broadcast(table, size):
        return rows.join(F.broadcast(table), on, how)
    return rows.join(table, on, how)
