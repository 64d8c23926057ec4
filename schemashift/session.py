"""Spark session settings and the shared folders jobs write to.

Jobs never invent machine-local scratch paths. Anything a job persists
(checkpoints, run folders, exported snapshots) goes under the folder the
cluster names in ``spark.checkpoint.dir``; callers can always pass an
explicit location instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on: adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, switching
# a sort-merge join to a broadcast join when the measured side is small),
# zone-free timestamps compared in UTC, and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "schemashift",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir``). When it is unset, as
    in a bare local session, fall back to the warehouse folder so the
    location is still a session setting rather than a guessed path.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if directory:
        return directory.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints"
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/schemashift-runs/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it.

    Cuts the lineage: later stages read the files, whatever executors are
    lost, and nothing upstream runs twice.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
