"""SparkSession setup for the CLI and the tests."""

from pyspark.sql import SparkSession

# None of these settings affects results, so the queries also run on any other session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let jobs share most of their generated code, so it is compiled only once per executor.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`. Set resources via spark-submit or `conf`."""
    builder = SparkSession.builder.appName("tillvoice").config(
        map={**DEFAULT_SPARK_CONF, **conf}
    )
    return (builder.master(master) if master else builder).getOrCreate()
