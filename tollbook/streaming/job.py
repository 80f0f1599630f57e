"""Base class for streaming jobs with exactly-once micro-batch commits.

Reports of violence arrive months late and must still be counted, so no job sets a watermark.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``.

    Each micro-batch is committed as its own version and reads only data stored by earlier ones.
    On restart, Spark replays the unfinished micro-batch and overwrites the same commits, so a
    job restarted with the same root neither loses nor duplicates rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, *inputs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are committed."""

    @abstractmethod
    def commit(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch as commit ``version``. Versions start at 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result. Safe to call while the stream is running."""

    def start(self, *inputs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if omitted, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*inputs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch, batch_id: self.commit(batch, batch_id + 1))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *inputs: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(*inputs).awaitTermination()
        return self.read()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` to a scratch directory that the next micro-batch overwrites.

        The result uses the job's session, which has adaptive query execution, unlike the stream's session.
        """
        scratch_dir = f"{self.root}/scratch/{name}"
        df.write.mode("overwrite").parquet(scratch_dir)
        return self.spark.read.schema(df.schema).parquet(scratch_dir)
