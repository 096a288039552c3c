"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Python workers reuse memory from freed arrays instead of reallocating it from the OS.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}

# Local mode runs many small tasks, so per-task overhead dominates.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    app_name: str = "marquee",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    conf = SparkConf().setAppName(app_name)
    if master:
        conf.setMaster(master)
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    conf.setAll(
        list({**DEFAULT_SETTINGS, **local_settings, **(settings or {})}.items())
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
