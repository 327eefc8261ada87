"""Session helpers: a tuned SparkSession and shared folders for written tables.

Written tables and checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``. A session that sets none gets a folder under the
SQL warehouse; a cluster session whose warehouse lies on a machine's own disk
is refused, since executors could not read each other's stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

OUTPUT_DIR_CONF = "kinoscope.output.dir"
BROADCAST_BYTES_CONF = "kinoscope.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def build_session(master: str | None = None, app: str = "kinoscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with AQE, skew-join splitting and UTC time; the UI stays off."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    if not spark.sparkContext.master.startswith("local") and (":" not in warehouse or warehouse.startswith("file:")):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return warehouse.rstrip("/") + "/kinoscope-checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_root(spark: SparkSession) -> str:
    return (_conf(spark, OUTPUT_DIR_CONF) or shared_root(spark) + "/kinoscope-output").rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for the tables of one job run."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def broadcast_limit_bytes(spark: SparkSession) -> int:
    value = _conf(spark, BROADCAST_BYTES_CONF)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` as Parquet under the shared folder and reads it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but computes the plan
    once, with whole-stage code generation, and later readers get column
    pruning and filter pushdown. Survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/stages/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _STAGES.append(path)
    return spark.read.parquet(path)


def checkpoint_by(df: DataFrame, key: str, buckets: int, name: str = "stage") -> DataFrame:
    """Like ``checkpoint``, with the rows of a ``key`` in one of ``buckets``: later jobs group by it without a shuffle.

    ``df`` should come in as many partitions by ``key``, or each of its tasks writes a file per bucket.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    path = f"{shared_root(spark)}/stages/{table}"
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    _STAGES.append(path)
    _TABLES.append(table)
    return spark.table(table)


def remove_stages(spark: SparkSession) -> None:
    """Deletes the stage tables written so far by this process, once no result is read from them any more."""
    while _TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {_TABLES.pop()}")
    while _STAGES:
        path = spark._jvm.org.apache.hadoop.fs.Path(_STAGES.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _REUSED.clear()


_STAGES: list[str] = []
_TABLES: list[str] = []   # names of the bucketed ones in the session's catalogue
_REUSED: dict[tuple, tuple[tuple, object]] = {}


def input_state(spark: SparkSession, folder: str, tables: tuple[str, ...] = ("ratings", "movies")) -> tuple:
    """Paths, sizes and times of the files of ``tables``; changes whenever the tables do."""
    state = []
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(state))


def reuse(spark: SparkSession, name: str, source: str, build: Callable[[], T],
          tables: tuple[str, ...] = ("ratings", "movies")) -> T:
    """The result of ``build()`` for ``tables`` in ``source``, built again only when they change.

    Stages of the study (the hold-out, the train/test split, the tuning
    search) are written tables; jobs of the same application that need the
    same stage of unchanged tables read the stored result.
    """
    key, state = (spark.sparkContext.applicationId, name, source), input_state(spark, source, tables)
    if key not in _REUSED or _REUSED[key][0] != state:
        _REUSED[key] = (state, build())
    return _REUSED[key][1]
