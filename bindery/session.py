"""SparkSession builder with recommended settings. The jobs also work with any other session."""

from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints are intermediate data: Spark may clean them up once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs plan many small queries: cache their generated code, and skip
    # the formatted explain output that only the Spark UI would show.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Streaming file listing runs one task per new file, up to this limit.
    LISTING_TASKS_SETTING: "64",
    # The feed jobs keep every message ID in the state store, which soon outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(app_name: str = "bindery") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller or ``spark-submit`` sets the master."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
