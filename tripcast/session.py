"""A Spark session with the settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "tripcast", master: str | None = None, **conf) -> SparkSession:
    """Wall-clock timestamps read in UTC, adaptive execution with skew-join
    splitting and partition coalescing on, and any overrides in `conf`
    (dots written as double underscores, e.g. spark__sql__shuffle__partitions).

    On a cluster, set `spark.checkpoint.dir` and the warehouse directory to
    shared storage; the jobs cut lineage and write tables there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
