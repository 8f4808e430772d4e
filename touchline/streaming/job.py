"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.session import defaults, is_local, listing_settings
from touchline.sources.scratch import scratch_scope

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one folder.

    After a failure, Spark retries the uncommitted batch with the same ID. `store` writes under that
    ID and reads only earlier batches, so a restart neither loses nor duplicates data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.progress = f"{folder}/progress"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Aggregations emit only updated rows."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch from `transform`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Trigger every `interval` if given. Otherwise, process all available input and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
        )
        settings = dict(_STATE_STORE_SETTINGS)
        if is_local(self.spark):
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        # A query copies the session's settings when it starts.
        with defaults(self.spark, settings):
            return writer.start()

    def run(
        self, stream: DataFrame, interval: str | None = None, inbox: str | None = None
    ) -> None:
        """Start the job and await termination. `inbox` is the source folder of `stream`."""
        with defaults(self.spark, listing_settings(self.spark, inbox)):
            query = self.start(stream, interval)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)
