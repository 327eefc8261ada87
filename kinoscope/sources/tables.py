"""Typed access to the four tables of the rating service.

Each reader takes the folder that holds the Parquet tables and selects the
declared columns, so a scan reads only what a job projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

MOVIE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "movie_lines": MOVIE_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``name`` from ``folder`` with its declared column types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_lines")
