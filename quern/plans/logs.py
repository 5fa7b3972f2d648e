"""Batch analytics over the delivered message logs (ad clicks, searches, product clicks).

Messages replayed by the broker repeat their ``msg_id`` and are counted once; client
retries carry a new ``msg_id`` and count.  Days are UTC calendar days of ``event_ts``.
Replays are exact copies of a row, so after projecting a message to the columns a job
needs (all functions of the row), ``distinct()`` removes exactly the replays; it plans
as a hash aggregate with map-side combining, so a message replayed many times costs
one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.records import log_fields, utc_day
from quern.functions.text import fold_text, nonempty
from quern.operators.ranking import top_n_per_group
from quern.operators.scans import prior_max
from quern.sources.tables import read_table

# DuckDB: the space-split fields of a log line (trailing empty fields dropped).
FIELDS_SQL = (
    "CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
BILLABLE_CLICKS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (msg_id) msg_id, event_ts, line FROM ad_click_log),
clicks AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, f[2] AS "user"
           FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM once) WHERE len(f) >= 2 AND f[2] <> ''),
blocked AS (SELECT DISTINCT user_name FROM ad_blacklist WHERE blocked AND user_name IS NOT NULL)
SELECT day, "user", count(*) AS clicks FROM clicks
WHERE "user" NOT IN (SELECT user_name FROM blocked)
GROUP BY day, "user"
"""
DAILY_TOP3_SQL = f"""
WITH once AS (SELECT DISTINCT ON (msg_id) msg_id, event_ts, line FROM product_click_log),
clicks AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, f[2] AS product, f[3] AS category
           FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM once) WHERE len(f) >= 3 AND f[2] <> '' AND f[3] <> ''),
counted AS (SELECT day, category, product, count(*) AS click_count FROM clicks GROUP BY ALL)
SELECT day, category, rank, product, click_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, category ORDER BY click_count DESC, product) AS INTEGER) AS rank
  FROM counted) WHERE rank <= 3
"""


def billable_ad_clicks_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per UTC day and user, replays removed and blocked users dropped.

    Plan: parse each message, keep only (msg_id, day, user) and drop repeated rows
    (replays are exact copies, so this removes exactly the repeated ``msg_id``s; it
    is a hash aggregate keyed by the uniform ``msg_id``), count per (day,
    user) with map-side partial aggregation (so a click-farm user costs one row per
    task), and only then anti-join the blocked users, so the join sees one row per
    (day, user) instead of one per click.  A user is blocked if any entry says so.
    """
    fields = log_fields(read_table(spark, base_dir, "ad_click_log"), ["date", "user"])
    clicks = fields.filter(nonempty(F.col("user"))).select("msg_id", utc_day("event_ts").alias("day"), "user")
    per_user = clicks.distinct().groupBy("day", "user").agg(F.count(F.lit(1)).alias("clicks"))
    return per_user.join(blocked_users(read_table(spark, base_dir, "ad_blacklist")), "user", "left_anti").select(
        "day", "user", "clicks"
    )


def blocked_users(blacklist: DataFrame) -> DataFrame:
    """Distinct user names with at least one ``blocked = true`` entry (NULL flags never block)."""
    return blacklist.filter(F.col("blocked") & F.col("user_name").isNotNull()).select(F.col("user_name").alias("user")).distinct()


def daily_top3_products(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per UTC day and category, the ``n`` most clicked products (ties: product code-point order)."""
    fields = log_fields(read_table(spark, base_dir, "product_click_log"), ["user", "product", "category"])
    clicks = fields.filter(nonempty(F.col("product")) & nonempty(F.col("category"))).select(
        "msg_id", utc_day("event_ts").alias("day"), "category", "product"
    )
    counted = clicks.distinct().groupBy("day", "category", "product").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    top = top_n_per_group(counted, ["day", "category"], [F.col("click_count").desc(), F.col("product").asc()], n)
    return top.select("day", "category", "rank", "product", "click_count")


def searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search messages split into ``user`` and ``term`` (missing fields NULL)."""
    return log_fields(read_table(spark, base_dir, "search_log"), ["user", "term"])


def approx_distinct_searchers_per_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users searching each UTC day (HyperLogLog++, relative SD ``rsd``)."""
    s = searches(spark, base_dir).filter(nonempty(F.col("user")) & nonempty(F.col("term")))
    return s.groupBy(utc_day("event_ts").alias("day")).agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("users")
    )


def approx_hot_terms_per_day(
    spark: SparkSession, base_dir: str, support: float = 0.002, error: float = 0.001, tracked: int = 10_000
) -> DataFrame:
    """Terms holding at least ``support`` of a day's searches, with estimated counts.

    Each task keeps ``tracked`` counters a day whatever the vocabulary, and their sketches
    are merged.  Terms are reported from half the allowed error below ``support``."""
    s = log_fields(read_table(spark, base_dir, "search_log"), ["user", "term"]).filter(nonempty(F.col("term")))
    once = s.select("msg_id", utc_day("event_ts").alias("day"), "term").distinct()
    least = support - error / 2
    top = F.expr(f"approx_top_k(term, {int(1 / least) + 1}, {tracked})")
    counted = once.groupBy("day").agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    found = counted.select("day", "n", F.inline("top").alias("term", "est"))
    return found.filter(F.col("est") >= least * F.col("n")).select("day", "term", "est")


LOG_TABLES = ("product_click_log", "search_log", "ad_click_log")
# Lateness thresholds reported, in seconds.
BEHIND_THRESHOLDS = {"behind_1m": 60, "behind_10m": 600, "behind_1h": 3600, "behind_6h": 21600}

LATE_ARRIVALS_SQL = """
WITH m AS (
  SELECT DISTINCT 'product_click_log' AS stream, msg_id, event_ts FROM product_click_log
  UNION ALL SELECT DISTINCT 'search_log', msg_id, event_ts FROM search_log
  UNION ALL SELECT DISTINCT 'ad_click_log', msg_id, event_ts FROM ad_click_log),
p AS (SELECT stream, event_ts,
             max(event_ts) OVER (PARTITION BY stream ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM m),
b AS (SELECT stream, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, epoch_us(seen) - epoch_us(event_ts) AS behind FROM p)
SELECT stream, day, count(*) AS messages,
       count(*) FILTER (WHERE behind > 60000000) AS behind_1m,
       count(*) FILTER (WHERE behind > 600000000) AS behind_10m,
       count(*) FILTER (WHERE behind > 3600000000) AS behind_1h,
       count(*) FILTER (WHERE behind > 21600000000) AS behind_6h,
       CAST(greatest(coalesce(max(behind), 0), 0) AS DOUBLE) / 1000000 AS max_behind_s
FROM b GROUP BY stream, day
"""


def late_arrivals_per_day(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """Per log and UTC day: messages delivered (replays once) and how many arrived behind
    the latest event time already delivered by more than 1 min, 10 min, 1 h and 6 h,
    with the largest such lag.  A stream whose watermark delay is D drops exactly the
    messages behind by more than D, so this sizes the delay from the data.
    """
    frames = [read_table(spark, base_dir, t).select(F.lit(t).alias("stream"), "msg_id", "event_ts") for t in tables]
    delivered = frames[0]
    for f in frames[1:]:
        delivered = delivered.unionByName(f)
    # Replays are exact copies: drop them for counting, keep them for the bucket maxima.
    seen = prior_max(delivered.distinct(), "msg_id", "event_ts", "seen", by=["stream"], maxima_from=delivered)
    behind = (F.unix_micros("seen") - F.unix_micros("event_ts")).alias("behind")
    rows = seen.select("stream", utc_day("event_ts").alias("day"), behind)
    counts = [F.count(F.when(F.col("behind") > s * 1_000_000, 1)).alias(name) for name, s in BEHIND_THRESHOLDS.items()]
    return rows.groupBy("stream", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        *counts,
        (F.greatest(F.coalesce(F.max("behind"), F.lit(0)), F.lit(0)) / 1_000_000).cast("double").alias("max_behind_s"),
    )


FOLDED_TERMS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (msg_id) msg_id, event_ts, line FROM search_log),
t AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, f[2] AS term
      FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM once) WHERE len(f) >= 2 AND f[2] <> '')
SELECT day, lower(nfc_normalize(term)) AS term, count(*) AS searches, count(DISTINCT term) AS spellings
FROM t GROUP BY ALL
"""


def search_terms_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches per UTC day and term, with spellings that differ only in case or Unicode
    normalisation counted as one term (NFC, lower case); ``spellings`` is how many raw
    spellings were merged.  Replays count once.

    Messages are first counted per (day, raw term) on the JVM; the Python folding then
    runs once per distinct pair, and a second aggregation merges the folded terms.
    """
    s = log_fields(read_table(spark, base_dir, "search_log"), ["user", "term"]).filter(nonempty(F.col("term")))
    once = s.select("msg_id", utc_day("event_ts").alias("day"), "term").distinct()
    raw = once.groupBy("day", "term").agg(F.count(F.lit(1)).alias("n"))
    folded = raw.select("day", fold_text("term").alias("folded"), "n")
    return folded.groupBy("day", F.col("folded").alias("term")).agg(
        F.sum("n").cast("bigint").alias("searches"), F.count(F.lit(1)).alias("spellings")
    )


SUGGESTIONS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (msg_id) msg_id, line FROM search_log),
t AS (SELECT lower(nfc_normalize(f[2])) AS term, count(*) AS searches FROM (SELECT {FIELDS_SQL} AS f FROM once) WHERE len(f) >= 2 AND f[2] <> '' GROUP BY 1),
p AS (SELECT substr(term, 1, CAST(unnest(range(1, length(term) + 1)) AS INTEGER)) AS prefix, term, searches FROM t)
SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches
FROM p QUALIFY rank <= 5
"""


def search_suggestions(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """For everything a user may have typed so far, the ``n`` most searched terms that begin with it.

    Spellings that differ only in case or Unicode normalisation are one term; replays count once.
    Searches are counted per term first, and each task keeps its best ``n`` terms of a prefix,
    so a short prefix that most terms share costs no more than a rare one."""
    s = log_fields(read_table(spark, base_dir, "search_log"), ["user", "term"]).filter(nonempty(F.col("term")))
    raw = s.select("msg_id", "term").distinct().groupBy("term").agg(F.count("*").alias("n"))
    terms = raw.select(fold_text("term").alias("term"), "n").groupBy("term").agg(F.sum("n").alias("searches"))
    typed = F.transform(F.sequence(F.lit(1), F.char_length("term")), lambda i: F.substring(F.col("term"), F.lit(1), i))
    prefixes = terms.select(F.explode(typed).alias("prefix"), "term", "searches")
    best = top_n_per_group(prefixes, ["prefix"], [F.desc("searches"), F.asc("term")], n)
    return best.select("prefix", "rank", "term", "searches")


# The click date formats a client may report: ISO date-time, a slash date, epoch seconds.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
EPOCH_SECONDS = r"^[0-9]+\z"

REPORTED_DAYS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (msg_id) msg_id, event_ts, line FROM ad_click_log WHERE line IS NOT NULL),
d AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(f[1], '') AS r
      FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM once))
SELECT day,
       CASE
         WHEN regexp_full_match(r, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              AND try_strptime(r, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           THEN CAST(try_strptime(substr(r, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(r, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(try_strptime(r, '%Y/%m/%d') AS DATE)
         WHEN regexp_full_match(r, '[0-9]+') AND TRY_CAST(r AS BIGINT) < 253402300800
           THEN DATE '1970-01-01' + CAST(floor(CAST(r AS BIGINT) / 86400) AS INTEGER)
       END AS reported_day,
       count(*) AS clicks
FROM d GROUP BY ALL
"""


# Days from 1970-01-01 to the first and last day a calendar date can name.
CALENDAR_DAYS = (-719_162, 2_932_896)


def reported_day(text: Column) -> Column:
    """The UTC calendar day a client-reported click date names, or NULL: an ISO
    date-time, a ``yyyy/MM/dd`` date or epoch seconds (of the years 1 to 9999), each matched
    exactly before it is converted, so no format is guessed leniently."""
    iso_ok = text.rlike(ISO_DATETIME) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    iso = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    slash = F.try_to_date(text, "yyyy/MM/dd")
    day = F.floor(text.try_cast("bigint") / F.lit(86_400))
    seconds = F.when(day.between(*CALENDAR_DAYS), F.date_from_unix_date(day.cast("int")))
    return (
        F.when(iso_ok, iso)
        .when(text.rlike(SLASH_DATE), slash)
        .when(text.rlike(EPOCH_SECONDS), seconds)
    )


def ad_clicks_by_reported_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks per UTC event day and the day the client reported in the message
    (replays once).  Messages whose reported date is missing or in no known format
    appear with a NULL ``reported_day``, so the report also measures how many dates
    cannot be read and how far reported days drift from event days."""
    fields = log_fields(read_table(spark, base_dir, "ad_click_log").filter(F.col("line").isNotNull()), ["date", "user"])
    days = fields.select("msg_id", utc_day("event_ts").alias("day"), reported_day(F.coalesce(F.col("date"), F.lit(""))).alias("reported_day"))
    return days.distinct().groupBy("day", "reported_day").agg(F.count(F.lit(1)).alias("clicks"))


BLOCKED_SHARE_SQL = f"""
WITH once AS (SELECT DISTINCT ON (msg_id) msg_id, event_ts, line FROM ad_click_log),
c AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, f[2] AS "user"
      FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM once) WHERE len(f) >= 2 AND f[2] <> ''),
b AS (SELECT DISTINCT user_name FROM ad_blacklist WHERE blocked AND user_name IS NOT NULL),
m AS (SELECT day, "user" IN (SELECT user_name FROM b) AS is_blocked FROM c)
SELECT day, count(*) AS clicks, count(*) FILTER (WHERE is_blocked) AS blocked_clicks,
       CAST(count(*) FILTER (WHERE is_blocked) AS DOUBLE) / count(*) AS blocked_share
FROM m GROUP BY day
"""


def blocked_clicks_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: ad clicks with a user (replays once), how many of them the blacklist
    blocks, and that share.  Clicks are counted per (day, user) before the blocked list
    is joined, so the join sees one row per user and day however active a user is."""
    fields = log_fields(read_table(spark, base_dir, "ad_click_log"), ["date", "user"])
    clicks = fields.filter(nonempty(F.col("user"))).select("msg_id", utc_day("event_ts").alias("day"), "user")
    per_user = clicks.distinct().groupBy("day", "user").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_user.join(
        blocked_users(read_table(spark, base_dir, "ad_blacklist")).withColumn("_blocked", F.lit(True)), "user", "left"
    )
    blocked = F.sum(F.when(F.col("_blocked"), F.col("n")).otherwise(0))
    return flagged.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("clicks"),
        blocked.cast("bigint").alias("blocked_clicks"),
        (blocked / F.sum("n")).cast("double").alias("blocked_share"),
    )
