"""Session helpers: a local session for development and the shared work folder.

Jobs that must cut lineage or land intermediate tables write below the folder
the cluster names in ``spark.checkpoint.dir`` (its ``gameform/`` subfolder). On a cluster that folder is
shared storage visible to every executor; only a local-mode session without
the setting gets a fresh temporary folder, so development and tests work out
of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "gameform", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_LOCAL_DIRS: dict[str, str] = {}
_TEMPORARY: ContextVar[str | None] = ContextVar("temporary_tables", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint folder on a classic session). When neither is set and the
    master is local, one temporary folder per application is made; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    app = spark.conf.get("spark.app.id", "local")
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="gameform-checkpoint-")
    return _LOCAL_DIRS[app]


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/gameform/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor
    recomputes nothing before it), and later reads keep Parquet's column
    pruning, filter pushdown and vectorised scans.
    """
    spark = df.sparkSession
    folder = _TEMPORARY.get()
    path = f"{folder}/{uuid.uuid4().hex[:12]}" if folder else run_dir(spark, "stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`checkpoint` writes inside the block when the block ends.

    Results needed later must be written elsewhere before that. Only the new folder made here is removed.
    """
    folder = run_dir(spark, "temporary")
    before = _TEMPORARY.set(folder)
    try:
        yield
    finally:
        _TEMPORARY.reset(before)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``compute`` returns in the shared folder, without the intermediate tables it needed."""
    path = run_dir(spark, "result")
    with temporary_tables(spark):
        compute().write.parquet(path)
    return spark.read.parquet(path)


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``s3a://`` intact."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
