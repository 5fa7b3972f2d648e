"""Streaming sources: message logs and text files landing in folders, broker topics, sockets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One delivered message: broker offset, event time, raw text.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# The columns a broker source delivers.
BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def log_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Message-log Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_ts_from_path(path: Column, pattern: str = r"batch=(\d+)") -> Column:
    """The arrival time a landing folder encodes in its name as epoch microseconds."""
    return F.timestamp_micros(F.regexp_extract(path, pattern, 1).cast("bigint"))


STAMP = r"^(-?\d+)\t"


def stamped_line(batch_ts: Column, line: Column) -> Column:
    """``line`` after its arrival time, as ``landed_text_stream(..., stamped=True)`` reads it."""
    return F.concat(F.unix_micros(batch_ts).cast("string"), F.lit("\t"), line)


def landed_text_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, batch_pattern: str = r"batch=(\d+)", stamped: bool = False
) -> DataFrame:
    """Lines of text files landing in ``folder``: ``line`` and ``batch_ts``, the arrival
    batch named by the file's ``batch=<epoch micros>`` folder.

    With ``stamped``, a file may hold many arrivals: each line follows its arrival time (epoch
    micros) and a tab, see :func:`stamped_line`.  Small arrivals then need no file each, which
    takes far longer to write and list than to read.  A line without a stamp has no ``batch_ts``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(folder, lineSep="\n")
    if stamped:
        stamp = F.nullif(F.regexp_extract("value", STAMP, 1), F.lit(""))
        return raw.select(F.regexp_replace("value", STAMP, "").alias("line"), F.timestamp_micros(stamp.cast("bigint")).alias("batch_ts"))
    return raw.select(F.col("value").alias("line"), batch_ts_from_path(F.col("_metadata.file_path"), batch_pattern).alias("batch_ts"))


def broker_options(
    bootstrap_servers: str,
    topics: list[str],
    group: str | None = None,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Reader options for subscribing to ``topics`` on the given brokers."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    if group:
        opts["groupIdPrefix"] = group
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def broker_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    group: str | None = None,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
) -> DataFrame:
    """Messages of ``topics`` read directly from broker partitions (Kafka source).

    Read positions are stored in the query's checkpoint, so a query restarted with the
    same checkpoint resumes from them; ``group`` names the consumer group used for the
    broker-side bookkeeping.  Requires the Kafka connector on the classpath.
    """
    opts = broker_options(bootstrap_servers, topics, group, starting_offsets, min_partitions)
    return spark.readStream.format("kafka").options(**opts).load()


def broker_records_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker-shaped records (key, value, topic, partition, offset, timestamp) landing as
    Parquet files, e.g. a topic archived to storage and replayed."""
    reader = spark.readStream.schema(BROKER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def socket_options(host: str, port: int) -> dict[str, str]:
    """Reader options for lines from a TCP peer, each stamped with its arrival time."""
    return {"host": host, "port": str(port), "includeTimestamp": "true"}


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines received from a TCP peer, with their arrival time (``value``, ``timestamp``)."""
    return spark.readStream.format("socket").options(**socket_options(host, port)).load()
