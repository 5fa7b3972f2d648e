"""Reports on who clicks and searches what: by country, by product, by day, and over time.

Messages replayed by the broker count once (see :mod:`quern.plans.logs`).  Each report first
reduces messages to one row per user and thing counted, so that a very active user costs
few rows in the joins that follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.functions.records import log_fields, product_clicks, revenue_records, utc_day
from quern.functions.text import nonempty
from quern.operators.ranking import top_n_per_group
from quern.plans.logs import FIELDS_SQL, blocked_users
from quern.plans.revenue import REVENUE_ROWS_SQL
from quern.sources.tables import read_table

CLICKS_SQL = f"""
SELECT msg_id, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, f[1] AS "user", f[2] AS product, f[3] AS category
FROM (SELECT DISTINCT ON (msg_id) msg_id, event_ts, {FIELDS_SQL} AS f FROM product_click_log)
WHERE len(f) >= 3 AND f[1] <> '' AND f[2] <> '' AND f[3] <> ''
"""

COUNTRY_REPORT_SQL = f"""
WITH latest AS (SELECT DISTINCT ON (name) name, nullif(lower(trim(country, ' ')), '') AS country
                FROM user_profiles WHERE name IS NOT NULL ORDER BY name, updated_at DESC NULLS LAST, user_id DESC NULLS LAST),
c AS (SELECT "user", country, category FROM ({CLICKS_SQL}) LEFT JOIN latest ON name = "user")
SELECT 'category' AS level, country, category, count(*) AS clicks, count(DISTINCT "user") AS users FROM c GROUP BY country, category
UNION ALL SELECT 'country', country, NULL, count(*), count(DISTINCT "user") FROM c GROUP BY country
UNION ALL SELECT 'total', NULL, NULL, count(*), count(DISTINCT "user") FROM c
"""


def clicks_by_country_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and distinct users per country and product category, per country, and in total.

    A user's country is that of their latest profile.  ``level`` is ``category``, ``country`` or
    ``total``.  Users are counted exactly without a distinct count per level: a user has one
    country, so marking one of their rows lets the upper levels add up the marks."""
    profiles = read_table(spark, base_dir, "user_profiles").filter("name is not null")
    country = F.lower(F.trim("country"))
    latest = profiles.groupBy(F.col("name").alias("user")).agg(
        F.max_by(F.when(country != "", country), F.struct("updated_at", "user_id")).alias("country")
    )
    clicks = product_clicks(read_table(spark, base_dir, "product_click_log")).select("msg_id", "user", "category").distinct()
    per_user = clicks.groupBy("user", "category").agg(F.count("*").alias("n"))
    once = F.row_number().over(Window.partitionBy("user").orderBy("category")) == 1
    placed = per_user.join(latest, "user", "left").withColumn("once", once.cast("int"))
    cells = placed.groupBy("country", "category").agg(F.sum("n").alias("clicks"), F.count("*").alias("users"), F.sum("once").alias("firsts"))
    by_country = cells.groupBy("country").agg(F.sum("clicks").alias("clicks"), F.sum("firsts").alias("users"))
    total = by_country.agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"), F.coalesce(F.sum("users"), F.lit(0)).alias("users"))
    nothing = F.lit(None).cast("string")
    return (
        cells.select(F.lit("category").alias("level"), "country", "category", "clicks", "users")
        .union(by_country.select(F.lit("country"), "country", nothing, "clicks", "users"))
        .union(total.select(F.lit("total"), nothing, nothing, "clicks", "users"))
    )


REVENUE_PER_CLICK_SQL = f"""
WITH c AS (SELECT category, product, count(*) AS clicks FROM (
             SELECT f[2] AS product, f[3] AS category
             FROM (SELECT DISTINCT ON (msg_id) msg_id, {FIELDS_SQL} AS f FROM product_click_log)
             WHERE len(f) >= 3 AND f[2] <> '' AND f[3] <> '') GROUP BY ALL),
r AS (SELECT category, product, sum(revenue) AS revenue FROM ({REVENUE_ROWS_SQL})
      WHERE product <> '' AND category <> '' AND revenue IS NOT NULL GROUP BY ALL)
SELECT category, product, coalesce(clicks, 0) AS clicks, CAST(revenue AS DECIMAL(38, 0)) AS revenue,
       CAST(revenue AS DOUBLE) / clicks AS revenue_per_click
FROM c FULL JOIN r USING (category, product)
"""


def product_revenue_per_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, revenue and revenue per click of every product that has either.

    Both sides are added up per product before they are joined, so neither multiplies."""
    fields = log_fields(read_table(spark, base_dir, "product_click_log"), ["user", "product", "category"])
    clicked = fields.filter(nonempty(F.col("product")) & nonempty(F.col("category"))).select("msg_id", "category", "product").distinct()
    clicks = clicked.groupBy("category", "product").agg(F.count("*").alias("clicks"))
    sold = revenue_records(read_table(spark, base_dir, "revenue_file")).filter(
        nonempty(F.col("product")) & nonempty(F.col("category")) & F.col("revenue").isNotNull()
    )
    revenue = sold.groupBy("category", "product").agg(F.sum(F.col("revenue").cast("decimal(38,0)")).cast("decimal(38,0)").alias("revenue"))
    return clicks.join(revenue, ["category", "product"], "full").select(
        "category", "product", F.coalesce("clicks", F.lit(0)).alias("clicks"), "revenue",
        (F.col("revenue").cast("double") / F.col("clicks")).alias("revenue_per_click"),
    )


RELATED_PRODUCTS_SQL = f"""
WITH s AS (SELECT DISTINCT "user", category, product FROM ({CLICKS_SQL})),
u AS (SELECT category, product, count(*) AS n FROM s GROUP BY ALL),
p AS (SELECT a.category, a.product, b.category AS related_category, b.product AS related_product, count(*) AS common_users
      FROM s a JOIN s b ON a."user" = b."user" AND (a.category, a.product) <> (b.category, b.product) GROUP BY ALL),
q AS (SELECT p.*, common_users / (x.n + y.n - common_users) AS similarity
      FROM p JOIN u x ON x.category = p.category AND x.product = p.product
             JOIN u y ON y.category = related_category AND y.product = related_product)
SELECT category, product, rank, related_category, related_product, common_users, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category, product
    ORDER BY similarity DESC, related_category, related_product) AS INTEGER) AS rank FROM q) WHERE rank <= 3
"""


def related_products(spark: SparkSession, base_dir: str, n: int = 3, share: int = 1000) -> DataFrame:
    """Per product, the ``n`` products whose clicking users overlap most with its own (users who
    clicked both, divided by users who clicked either).

    Products meet through the users they share.  A user who clicked more than ``share``
    products is dealt over several tasks, each of which pairs a part of the products with all."""
    clicks = product_clicks(read_table(spark, base_dir, "product_click_log"))
    seen = clicks.select("user", F.struct("category", "product").alias("item")).distinct()
    parts = seen.groupBy("user").agg(F.ceil(F.count("*") / share).cast("int").alias("parts"))
    dealt = seen.join(parts, "user")
    mine = dealt.select("user", F.pmod(F.xxhash64("item"), "parts").cast("int").alias("part"), F.col("item").alias("a"))
    others = dealt.select("user", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item").alias("b"))
    common = mine.join(others, ["user", "part"]).filter("a < b").groupBy("a", "b").agg(F.count("*").alias("common_users"))
    users = seen.groupBy("item").agg(F.count("*").alias("n"))
    known = common.join(users.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a").join(
        users.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b"
    )
    similarity = F.col("common_users") / (F.col("n_a") + F.col("n_b") - F.col("common_users"))
    pair = lambda x, y: F.struct(F.col(x).alias("item"), F.col(y).alias("other"))
    both_ways = F.inline(F.array(pair("a", "b"), pair("b", "a")))
    pairs = known.select("common_users", similarity.alias("similarity"), both_ways)
    top = top_n_per_group(pairs, ["item"], [F.col("similarity").desc(), F.col("other").asc()], n)
    return top.select(
        "item.category", "item.product", "rank", F.col("other.category").alias("related_category"),
        F.col("other.product").alias("related_product"), "common_users", "similarity",
    )


ATTRIBUTION_SQL = f"""
WITH s AS (SELECT msg_id, event_ts, f[1] AS "user", f[2] AS term
           FROM (SELECT DISTINCT ON (msg_id) msg_id, event_ts, {FIELDS_SQL} AS f FROM search_log)
           WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
m AS (SELECT c.msg_id, any_value(c.category) AS category,
             max(CASE WHEN s.msg_id IS NOT NULL THEN {{'ts': s.event_ts, 'id': s.msg_id, 'term': s.term}} END) AS hit
      FROM ({CLICKS_SQL}) c LEFT JOIN s ON s."user" = c."user"
        AND s.event_ts <= c.event_ts AND s.event_ts >= c.event_ts - INTERVAL 30 MINUTE
      GROUP BY c.msg_id)
SELECT hit.term AS term, category, count(*) AS clicks, count(DISTINCT hit.id) AS searches FROM m GROUP BY ALL
"""


def search_to_click_attribution(spark: SparkSession, base_dir: str, minutes: int = 30) -> DataFrame:
    """Product clicks per category and the search term that led to them: the same user's latest
    search, ``minutes`` old at most (NULL term: none), with the number of searches credited.

    Time is cut into slots of that length.  A search also stands in the slot after its own, so a
    click finds its search within one slot, and a busy user's history is spread over tasks."""
    length = minutes * 60_000_000
    at = F.unix_micros("event_ts")
    fields = log_fields(read_table(spark, base_dir, "search_log"), ["user", "term"])
    searches = fields.filter(nonempty(F.col("user")) & nonempty(F.col("term"))).select("msg_id", at.alias("at"), "user", "term").distinct()
    clicks = product_clicks(read_table(spark, base_dir, "product_click_log")).select("msg_id", at.alias("at"), "user", "category").distinct()
    slot = F.floor(F.col("at") / F.lit(length))
    found = F.struct("at", "msg_id", "term")
    events = searches.select("user", F.explode(F.array(slot, slot + 1)).alias("slot"), "at", "msg_id", found.alias("search"), F.lit(None).cast("string").alias("category"))
    events = events.unionByName(clicks.select("user", slot.alias("slot"), "at", "msg_id", F.lit(None).cast(events.schema["search"].dataType).alias("search"), "category"))
    so_far = Window.partitionBy("user", "slot").orderBy("at", F.col("category").isNotNull(), "msg_id").rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("last", F.last("search", ignorenulls=True).over(so_far)).filter("category is not null")
    credited = matched.select("category", F.when(F.col("at") - F.col("last.at") <= length, F.col("last")).alias("s"))
    per_search = credited.groupBy(F.col("s.term").alias("term"), "category", F.col("s.msg_id").alias("search")).agg(F.count("*").alias("n"))
    return per_search.groupBy("term", "category").agg(F.sum("n").alias("clicks"), F.count("search").alias("searches"))


SUSPICIOUS_SQL = f"""
WITH c AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, f[2] AS "user"
           FROM (SELECT DISTINCT ON (msg_id) msg_id, event_ts, {FIELDS_SQL} AS f FROM ad_click_log) WHERE len(f) >= 2 AND f[2] <> ''),
d AS (SELECT day, "user", count(*) AS n, sum(count(*)) OVER (PARTITION BY day) AS total FROM c GROUP BY day, "user")
SELECT "user", min(day) AS first_day, count(*) AS days, CAST(sum(n) AS BIGINT) AS clicks FROM d
WHERE 100 * n >= total AND "user" NOT IN (SELECT user_name FROM ad_blacklist WHERE blocked AND user_name IS NOT NULL)
GROUP BY "user"
"""


def suspicious_ad_clickers(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Users who made ``share`` or more of a day's ad clicks and are not blocked yet: the first
    such day, how many there are, and the user's clicks on them."""
    fields = log_fields(read_table(spark, base_dir, "ad_click_log"), ["date", "user"])
    clicks = fields.filter(nonempty(F.col("user"))).select("msg_id", utc_day("event_ts").alias("day"), "user").distinct()
    per_user = clicks.groupBy("day", "user").agg(F.count("*").alias("n"))
    totals = per_user.groupBy("day").agg(F.sum("n").alias("total"))
    busy = per_user.join(totals, "day").filter(F.col("n") / F.col("total") >= share)
    new = busy.join(blocked_users(read_table(spark, base_dir, "ad_blacklist")), "user", "left_anti")
    return new.groupBy("user").agg(F.min("day").alias("first_day"), F.count("*").alias("days"), F.sum("n").alias("clicks"))


#: Each message log and the place of the user in its lines.
USER_FIELDS = {"product_click_log": 0, "search_log": 0, "ad_click_log": 1}

RETENTION_SQL = f"""
WITH a AS ({" UNION ".join(
    f'''SELECT f[{i + 1}] AS "user", CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day
        FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM {log}) WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> \'\''''
    for log, i in USER_FIELDS.items())}),
b AS (SELECT "user", day, min(day) OVER (PARTITION BY "user") AS first_day FROM a),
c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS users FROM b GROUP BY ALL)
SELECT *, users / first(users) OVER (PARTITION BY first_day ORDER BY days_later) AS share FROM c
"""


def user_retention_by_first_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first active on each day, in any log, how many are active again
    ``days_later``, as a number and as a share."""

    def active(log: str, place: int) -> DataFrame:
        fields = log_fields(read_table(spark, base_dir, log), ["f0", "f1"])
        return fields.filter(nonempty(F.col("f0")) & nonempty(F.col("f1"))).select(F.col(f"f{place}").alias("user"), utc_day("event_ts").alias("day"))

    days = reduce(DataFrame.union, [active(log, place) for log, place in USER_FIELDS.items()]).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user")))
    counts = first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("users"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("users") / cohort)


DAILY_CLICKS_SQL = f'SELECT day, category, count(*) AS clicks, count(DISTINCT "user") AS users FROM ({CLICKS_SQL}) GROUP BY ALL'
DAILY_CLICKS = "category string, clicks bigint, users bigint, day date"


def update_daily_clicks(delivery: DataFrame, folder: str) -> None:
    """Bring the summary of clicks and users per day and category in ``folder`` up to date with a
    delivery of click messages.

    Only days that the delivery touches are read and rewritten.  Counted clicks are kept by day
    under ``folder/clicks``, so late messages, replays in other deliveries and a delivery that
    is run again, even after a failure half way, all lead to the same summary."""
    spark, clicks, summary = delivery.sparkSession, f"{folder}/clicks", f"{folder}/summary"
    new = product_clicks(delivery).select("msg_id", "user", "category", utc_day("event_ts").alias("day")).distinct()
    days = [r["day"] for r in new.select("day").distinct().collect()]
    if not days:
        return
    kept = lambda: spark.read.schema("msg_id bigint, user string, category string, day date").parquet(clicks).filter(F.col("day").isin(days))
    new.limit(0).write.mode("append").partitionBy("day").parquet(clicks)  # the folder exists from the first delivery on
    unseen = new.join(kept().select("day", "msg_id"), ["day", "msg_id"], "left_anti").select(*new.columns)
    unseen.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(clicks)
    per_user = kept().groupBy("day", "category", "user").agg(F.count("*").alias("n"))
    counts = per_user.groupBy("day", "category").agg(F.sum("n").alias("clicks"), F.count("*").alias("users"))
    out = counts.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy("day").parquet(summary)


def read_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The summary that :func:`update_daily_clicks` keeps: ``day, category, clicks, users``."""
    return spark.read.schema(DAILY_CLICKS).parquet(f"{folder}/summary").select("day", "category", "clicks", "users")
