"""Tables that stay current while files arrive, kept by Spark's stateful aggregation.

A job is an ordinary aggregation of the arriving rows.  Run as a stream in
update mode, Spark keeps each group's running value in a RocksDB state store
below the stream's checkpoint: a batch reads and writes only the groups that it
holds, memory stays bounded however many groups there are, and a batch's
progress and values are committed together, so a stop or a lost executor neither
loses nor repeats rows.  That state is the current table.  Any session can read
it as it stood after the last batch:

    spark.read.format("statestore").load(checkpoint)

:func:`read_current` does this and gives the columns their names.  Unreadable
rows go to a Parquet table of their own, by a second stream over the same files.

The state keeps the number of ``spark.sql.shuffle.partitions`` that the first run had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(rows: DataFrame, checkpoint: str, sink: str | None = None, every: str | None = None) -> StreamingQuery:
    """Start a stream: an aggregation that only keeps its state current, or rows that are appended to ``sink``.

    It handles what has arrived and stops, or goes on with a batch ``every`` so often, as in ``"10 seconds"``.
    """
    spark = rows.sparkSession
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.format("parquet").option("path", sink) if sink else writer.format("noop").outputMode("update")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # a stream takes over the settings that hold when it starts
    try:
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before)


def read_current(spark: SparkSession, checkpoint: str, schema: StructType, keys: int) -> DataFrame:
    """The current table of an aggregation with this schema, whose first columns are its ``keys``.

    Its values must be counts, sums, minima or maxima, whose running value is also their result.
    """
    stored = spark.read.format("statestore").load(checkpoint)
    named = [F.col(part).cast(StructType(fields)).alias(part) for part, fields in (("key", schema.fields[:keys]), ("value", schema.fields[keys:]))]
    return stored.select(*named).select("key.*", "value.*")


def keep_current(totals: DataFrame, keys: int, folder: str, rejects: DataFrame | None = None) -> DataFrame:
    """Bring the table below ``folder`` up to date with the files that have arrived, and read it.

    ``folder`` also holds the progress: a later call goes on where the last one stopped, also after a failure.
    """
    running = [start_stream(totals, f"{folder}/current")]
    if rejects is not None:
        running.append(start_stream(rejects, f"{folder}/quarantine-progress", f"{folder}/quarantine"))
    for stream in running:
        stream.awaitTermination()
    return read_current(totals.sparkSession, f"{folder}/current", totals.schema, keys)
