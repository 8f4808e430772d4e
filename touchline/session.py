"""The Spark session configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from touchline.sources.files import qualify_path

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to choose broadcasts by size and to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders would force every stream and cached plan to recompile its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, and simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "touchline") -> SparkSession.Builder:
    """Return a builder with `SETTINGS`, leaving the master, resources and paths to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def listing_settings(
    spark: SparkSession, directory: str | None = None
) -> dict[str, str]:
    """Return settings to list many small directories with one task per core, not per directory.

    A `directory` on a mounted file system is listed on the driver. Planning needs each file's
    status either way, and a local system call is cheaper than a round trip to an executor.
    """
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {
        f"{conf_prefix}.parallelism": str(spark.sparkContext.defaultParallelism)
    }
    if directory and qualify_path(spark, directory).startswith("file:"):
        settings[f"{conf_prefix}.threshold"] = str(2**31 - 1)
    return settings


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with additional settings that do not affect jobs in other threads."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
