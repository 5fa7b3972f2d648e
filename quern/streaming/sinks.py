"""Micro-batch sinks that are safe to retry, and readers for what they wrote."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]


def trigger_options(trigger: dict | None) -> dict:
    """``None`` means: process everything available now, then stop."""
    return {"availableNow": True} if trigger is None else trigger


def batch_folder_writer(out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None) -> BatchFn:
    """A ``foreachBatch`` function writing each batch to ``out_dir/batch_id=N``, replacing
    that folder, so a re-run batch never duplicates its rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if transform is None else transform(batch, batch_id)
        out.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start streams inside this block with ``n`` shuffle (and state) partitions.

    A stream's state keeps the partition count of its first run for the life of its
    checkpoint; the session setting is restored as soon as the query has started."""
    if n is None:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def start_foreach_batch(
    stream: DataFrame, fn: BatchFn, checkpoint: str, output_mode: str = "append",
    trigger: dict | None = None, name: str | None = None, partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``fn`` as its ``foreachBatch`` sink.

    ``partitions`` sets the state/shuffle partition count of a new checkpoint; by default
    it is the session's ``spark.sql.shuffle.partitions``."""
    spark = stream.sparkSession
    w = stream.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    with state_partitions(spark, partitions):
        return w.trigger(**trigger_options(trigger)).start()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Everything a :func:`batch_folder_writer` wrote, with its ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(out_dir)


def jdbc_replace_batch_writer(url: str, table: str, properties: dict | None = None, batch_col: str = "batch_id") -> BatchFn:
    """A ``foreachBatch`` function for a database table: delete the rows a previous
    attempt of this micro-batch wrote (``batch_col = batch_id``, one statement issued
    from the driver), then append the batch with its ``batch_col``.  A retried batch
    therefore replaces its own rows.  Errors fail the batch and the query.  Nothing of
    the batch is collected to the driver."""
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        jvm = spark.sparkContext._jvm
        jprops = jvm.java.util.Properties()
        for k, v in props.items():
            jprops.setProperty(k, str(v))
        rows = batch.withColumn(batch_col, F.lit(batch_id).cast("bigint"))
        rows.limit(0).write.mode("append").jdbc(url, table, properties=props)  # creates a missing table
        conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
        try:
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {batch_col} = ?")
            stmt.setLong(1, batch_id)
            stmt.executeUpdate()
        finally:
            conn.close()
        rows.write.mode("append").jdbc(url, table, properties=props)

    return write


def start_preview(stream: DataFrame, rows: int = 10, output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch on the driver's console."""
    return (
        stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
        .outputMode(output_mode).trigger(**trigger_options(trigger)).start()
    )
