"""Jobs over the user-profile export: labels, default-format round trips, partition
discovery, and profiles as they were at some moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.functions.records import product_clicks
from quern.operators.joins import latest_before
from quern.plans.logs import FIELDS_SQL
from quern.session import run_dir
from quern.sources.files import read_partitioned
from quern.sources.tables import read_table, table_path

USER_LABELS_SQL = "SELECT user_id, 'Name: ' || name AS label FROM user_profiles"
NAME_COLOR_SQL = "SELECT name, favorite_color FROM user_profiles"
PROFILES_SQL = "SELECT user_id, name, favorite_color, favorite_numbers, updated_at, gender, country FROM user_profiles"
PROFILE_AT_CLICK_SQL = f"""
WITH clicks AS (SELECT msg_id, event_ts, f[1] AS "user", f[2] AS product, f[3] AS category
                FROM (SELECT DISTINCT ON (msg_id) msg_id, event_ts, {FIELDS_SQL} AS f FROM product_click_log)
                WHERE len(f) >= 3 AND f[1] <> '' AND f[2] <> '' AND f[3] <> ''),
states AS (SELECT DISTINCT ON (name, updated_at) * FROM user_profiles ORDER BY name, updated_at, user_id DESC)
SELECT msg_id, event_ts, "user", product, category, user_id, updated_at, favorite_color, favorite_numbers, gender, country
FROM clicks ASOF LEFT JOIN states ON name = "user" AND updated_at <= event_ts
"""
PROFILE_HISTORY_SQL = """
SELECT user_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       name, favorite_color, favorite_numbers, gender, country
FROM (SELECT DISTINCT ON (user_id, updated_at) * FROM user_profiles)
"""

PARTITION_KEYS = ["gender", "country"]


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile table read through the default data source format."""
    return spark.read.load(table_path(base_dir, "user_profiles"))


def user_name_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """``user_id`` and a display label ``Name: <name>``."""
    return profiles(spark, base_dir).select("user_id", F.concat(F.lit("Name: "), F.col("name")).alias("label"))


def save_name_color_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep name and favourite colour and save them with the default format, then read back."""
    out = run_dir(spark, "name_color")
    profiles(spark, base_dir).select("name", "favorite_color").write.save(out)
    return spark.read.load(out)


def folder_value(column: str) -> Column:
    """``column`` as a folder name can hold it.  An empty name would read as NULL, so the empty string
    becomes U+0001 (and a value of only that character gets one more)."""
    return F.when(F.col(column).rlike("^\\x01*\\z"), F.concat(F.col(column), F.lit("\x01"))).otherwise(F.col(column)).alias(column)


def value_of_folder(column: str) -> Column:
    """What :func:`folder_value` was made from."""
    return F.when(F.col(column).rlike("^\\x01+\\z"), F.substring(F.col(column), 2, 1 << 30)).otherwise(F.col(column)).alias(column)


def write_partitioned_profiles(df: DataFrame, root: str) -> None:
    """One folder per gender, then per country (``gender=F/country=Borvania``).

    The ``rebalance`` hint lets adaptive execution split a very large (gender, country)
    group over several tasks and merge small ones, so files are neither tiny nor huge."""
    named = df.withColumns({k: folder_value(k) for k in PARTITION_KEYS})
    named.hint("rebalance", *PARTITION_KEYS).write.partitionBy(*PARTITION_KEYS).parquet(root)


def partitioned_schema(df: DataFrame) -> T.StructType:
    """The data columns plus the partition keys as strings, so folder names are never
    re-typed by inference."""
    data = [f for f in df.schema.fields if f.name not in PARTITION_KEYS]
    return T.StructType(data + [T.StructField(k, T.StringType(), True) for k in PARTITION_KEYS])


def partitioned_profiles_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the profiles partitioned by gender and country and read the tree back from
    its root, with both keys taken from the folder names."""
    root = run_dir(spark, "profiles_by_gender_country")
    src = profiles(spark, base_dir)
    write_partitioned_profiles(src, root)
    back = read_partitioned(spark, root, schema=partitioned_schema(src))
    return back.select("user_id", "name", "favorite_color", "favorite_numbers", "updated_at", *map(value_of_folder, PARTITION_KEYS))


def profile_at_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product click (replays once) with the profile its user had at that moment, however
    old it was.  The six profile columns are NULL if the user had none yet."""
    clicks = product_clicks(read_table(spark, base_dir, "product_click_log")).distinct()
    states = profiles(spark, base_dir).withColumnRenamed("name", "user")
    found = latest_before(clicks, states, "user", "event_ts", "updated_at", ties="user_id")
    return found.select(*clicks.columns, "user_id", "updated_at", "favorite_color", "favorite_numbers", "gender", "country")


VERSION_COLUMNS = "user_id bigint, valid_from timestamp, name string, favorite_color string, favorite_numbers array<int>, gender string, country string"


def update_profile_history(delivery: DataFrame, folder: str, buckets: int = 64) -> None:
    """Bring the history of profile versions in ``folder`` up to date with a delivery of profile rows.

    A version is valid from its ``updated_at`` until the user's next one, so an old row that comes late
    splits the period of the version before it.  Users are dealt over ``buckets`` folders (the same
    number in every call), and only those that the delivery touches are read and rewritten.
    Versions are stored first and periods derived from them: deliveries may overlap, come in
    any order, and run again after a failure half way."""
    spark, versions, history = delivery.sparkSession, f"{folder}/versions", f"{folder}/history"
    bucket = F.pmod(F.hash("user_id"), F.lit(buckets)).alias("bucket")
    new = delivery.withColumnRenamed("updated_at", "valid_from").dropDuplicates(["user_id", "valid_from"])
    new = new.select("user_id", "valid_from", "name", "favorite_color", "favorite_numbers", "gender", "country", bucket)
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    if not touched:
        return
    known = lambda: spark.read.schema(f"{VERSION_COLUMNS}, bucket int").parquet(versions).filter(F.col("bucket").isin(touched))
    new.limit(0).write.mode("append").partitionBy("bucket").parquet(versions)  # the folder exists from the first delivery on
    unseen = new.join(known().select("bucket", "user_id", "valid_from"), ["bucket", "user_id", "valid_from"], "left_anti").select(*new.columns)
    unseen.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(versions)
    following = F.lead("valid_from").over(Window.partitionBy("bucket", "user_id").orderBy("valid_from"))
    periods = known().withColumn("valid_to", following).hint("rebalance", "bucket")
    periods.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(history)


def read_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile version with the period in which it was valid (``valid_to`` NULL: still is)."""
    stored = spark.read.schema(f"{VERSION_COLUMNS}, valid_to timestamp, bucket int").parquet(f"{folder}/history")
    return stored.select("user_id", "valid_from", "valid_to", "name", "favorite_color", "favorite_numbers", "gender", "country")
