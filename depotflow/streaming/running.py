"""Streaming sources and helpers for running a job over all available files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from depotflow import folders
from depotflow.sinks.tables import Store
from depotflow.sources.files import add_file_metadata
from depotflow.sources.tables import get_schema_ddl, replace_nan_with_null

BYTES_PER_BATCH = 2**33
# State grows with the data, so it is kept off-heap and checkpointed incrementally.
# State partitions are unloaded on commit, so only running tasks hold write buffers.
# Changelog checkpointing is off because each batch would then replay the changelog row by row.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under `folder` using an input table's declared schema.

    Each micro-batch reads whole files, up to `bytes_per_batch`. Pass None if files that arrive
    together must be processed together, and then deliver only one batch's worth at a time.
    """
    reader = _create_stream_reader(spark, folder, bytes_per_batch).schema(
        get_schema_ddl(table)
    )
    return replace_nan_with_null(reader.parquet(folder))


def read_line_stream(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = BYTES_PER_BATCH
) -> DataFrame:
    """Like `read_table_stream`, for lines of text files placed atomically in a delivery folder."""
    reader = _create_stream_reader(spark, folder, bytes_per_batch).schema(
        "value string"
    )
    return add_file_metadata(reader.text(folder, lineSep="\n"), folder)


def create_checkpointed_writer(
    df: DataFrame, output_mode: str, store: Store, name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the same store as its output tables."""
    writer = df.writeStream.outputMode(output_mode)
    return writer.option("checkpointLocation", store.path(f"checkpoints/{name}"))


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start a job from its checkpoint, process all available data, and stop.

    State is kept off-heap in RocksDB unless the session configures its own state store.
    """
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONFIG[key])
        query = writer.trigger(availableNow=True).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    query.awaitTermination()


def _create_stream_reader(
    spark: SparkSession, folder: str, bytes_per_batch: int | None
) -> DataStreamReader:
    folders.make_folder(spark, folder)
    limit_options = (
        {} if bytes_per_batch is None else {"maxBytesPerTrigger": bytes_per_batch}
    )
    return spark.readStream.options(recursiveFileLookup=True, **limit_options)
