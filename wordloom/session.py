"""Session-level helpers: shared work folder, lineage cuts and guarded broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table (rows) that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint folder); callers set it when they build the session.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a shared folder "
            "for checkpoints and job tables"
        )
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one table of one run."""
    return f"{work_dir(spark)}/wordloom/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    The write fails if the folder exists, so nothing is ever replaced. Reading
    the written table back cuts the lineage, so a lost executor recomputes from
    the table and not from the raw input. Texts take much less room with zstd
    than with Spark's default.
    """
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back."""
    return write_table(df, fresh_path(df.sparkSession, name))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``.

    Lexicons and stop lists are small, but they are user input; counting them
    first keeps a large one from being shipped to every executor. Past the
    bound the join falls back to a shuffle join chosen by the planner.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def written_broadcast(df: DataFrame, name: str) -> DataFrame:
    """``bounded_broadcast`` of a table that takes work to compute.

    The table is written first, so that counting it and joining it read the
    same rows and don't compute them twice.
    """
    return bounded_broadcast(materialize(df, name))


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small table to the driver, refusing when it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; pass a smaller list")
    return rows


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Jobs that run Python inside tasks (page parsing, stemming, heavy-hitter
    summaries) call this first; the package is zipped once per application
    into the work folder and added with ``addPyFile``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = fresh_path(spark, "package") + ".zip"
    local = target.split(":", 1)[1] if target.startswith("file:") else target
    if "://" in target and not target.startswith("file:"):
        local = None
    if local is None:
        import tempfile

        local = os.path.join(tempfile.mkdtemp(prefix="wordloom-package-"), "wordloom.zip")
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(local)
    _shipped.add(app)
