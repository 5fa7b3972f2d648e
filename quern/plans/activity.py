"""Reports on what users do over time: how many search at once, and how far they get."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.functions.records import log_fields, product_clicks, utc_day
from quern.functions.text import nonempty
from quern.operators.scans import last_seen, running_total
from quern.plans.logs import FIELDS_SQL
from quern.sources.tables import read_table

DAY = 86_400_000_000  # microseconds

PEAK_SESSIONS_SQL = f"""
WITH s AS (SELECT DISTINCT f[1] AS u, epoch_us(event_ts) AS t FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM search_log)
           WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
g AS (SELECT u, t, coalesce(t - lag(t) OVER (PARTITION BY u ORDER BY t) >= 1800000000, true) AS begins FROM s),
n AS (SELECT u, t, sum(begins::INT) OVER (PARTITION BY u ORDER BY t) AS k FROM g),
sessions AS (SELECT min(t) AS a, max(t) + 1800000000 AS b FROM n GROUP BY u, k),
moments AS (SELECT a AS t FROM sessions UNION SELECT unnest(range(a // {DAY} + 1, (b - 1) // {DAY} + 1)) * {DAY} FROM sessions),
deltas AS (SELECT t, sum(d) AS d FROM (SELECT a AS t, 1 AS d FROM sessions UNION ALL SELECT b, -1 FROM sessions UNION ALL SELECT t, 0 FROM moments) GROUP BY t),
open AS (SELECT t, sum(d) OVER (ORDER BY t) AS n FROM deltas)
SELECT make_date(CAST(t // {DAY} AS INTEGER)) AS day, CAST(max(n) AS BIGINT) AS sessions, to_timestamp(first(t ORDER BY n DESC, t) / 1000000) AS peak_ts
FROM open WHERE n > 0 GROUP BY t // {DAY}
"""


def session_bounds(events: DataFrame, gap_us: int) -> DataFrame:
    """``ts, change`` for sessions of ``user`` events at ``ts`` (microseconds), which end ``gap_us`` after the
    last event and join events less than that apart: +1 where one starts, -1 where one ends.

    Every event looks back to its user's one before, so a very active user is spread over tasks."""
    before = last_seen(events.withColumn("_ts", F.col("ts")), ["user"], ["ts"], "_ts", "last", itself=False)
    starts = before.filter(F.col("last").isNull() | (F.col("ts") - F.col("last") >= gap_us))
    change = lambda at, by: F.struct(at.alias("ts"), F.lit(by).alias("change"))
    both = F.array(change(F.col("ts"), 1), change(F.col("last") + gap_us, -1))
    final = events.groupBy("user").agg(F.max("ts").alias("ts")).select((F.col("ts") + gap_us).alias("ts"), F.lit(-1).alias("change"))
    return starts.select(F.inline(both)).filter("ts IS NOT NULL").union(final)


def peak_concurrent_sessions(spark: SparkSession, base_dir: str, gap_us: int = 1_800_000_000) -> DataFrame:
    """Per UTC day, the most search sessions open at once and when that was first reached.

    A session holds a user's searches less than 30 minutes apart and stays open for 30 minutes
    after the last.  Starts and ends are added up in time order; a change of zero at each
    midnight carries open sessions into the new day."""
    fields = log_fields(read_table(spark, base_dir, "search_log"), ["user", "term"]).filter(nonempty(F.col("user")) & nonempty(F.col("term")))
    events = fields.select("user", F.unix_micros("event_ts").alias("ts")).distinct()
    changes = session_bounds(events, gap_us).groupBy("ts").agg(F.sum("change").alias("change"))
    first, last = (F.floor(f(F.col("ts")) / F.lit(DAY)) for f in (F.min, F.max))
    days = events.agg(first.alias("a"), (last + 1).alias("b")).filter("a IS NOT NULL")
    midnights = days.select(F.explode(F.sequence("a", "b")).alias("day")).select((F.col("day") * DAY).alias("ts"), F.lit(0).cast("bigint").alias("change"))
    moments = changes.union(midnights).groupBy("ts").agg(F.sum("change").alias("change"))
    counted = running_total(moments, "ts", "change", "sessions").filter("sessions > 0")
    peak = F.max(F.struct("sessions", (-F.col("ts")).alias("first"))).alias("peak")
    per_day = counted.groupBy(utc_day(F.timestamp_micros("ts")).alias("day")).agg(peak)
    return per_day.select("day", "peak.sessions", F.timestamp_micros(-F.col("peak.first")).alias("peak_ts"))


HOUR = 3_600_000_000

PATHS_SQL = f"""
WITH s AS (SELECT DISTINCT f[1] AS u, event_ts AS t FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM search_log) WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
c AS (SELECT DISTINCT f[1] AS u, event_ts AS t FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM product_click_log) WHERE len(f) >= 3 AND f[1] <> '' AND f[2] <> '' AND f[3] <> ''),
a AS (SELECT DISTINCT f[2] AS u, event_ts AS t FROM (SELECT event_ts, {FIELDS_SQL} AS f FROM ad_click_log) WHERE len(f) >= 2 AND f[2] <> ''),
steps AS (SELECT CAST(s.t AT TIME ZONE 'UTC' AS DATE) AS day, s.u, max(CASE WHEN a.t IS NOT NULL THEN 2 WHEN c.t IS NOT NULL THEN 1 ELSE 0 END) AS got
          FROM s LEFT JOIN c ON c.u = s.u AND c.t BETWEEN s.t AND s.t + INTERVAL 1 HOUR
                 LEFT JOIN a ON a.u = s.u AND a.t BETWEEN c.t AND s.t + INTERVAL 1 HOUR GROUP BY ALL)
SELECT day, count(*) FILTER (WHERE got = 0) AS searched, count(*) FILTER (WHERE got = 1) AS clicked, count(*) FILTER (WHERE got = 2) AS ad_clicked
FROM steps GROUP BY day
"""


def search_click_paths(spark: SparkSession, base_dir: str, within_us: int = HOUR) -> DataFrame:
    """Per UTC day, the users whose furthest path from a search led nowhere, to a product click, or on to
    an ad click, all within an hour of the search.

    Going back in time, every event knows the next ad click and the next product click with the ad
    click after it; a search then only compares times.  Time is cut into slots of an hour; clicks also
    stand in the slot before their own, so a path lies within one slot and a busy user is
    spread over tasks."""
    at = F.unix_micros("event_ts").alias("at")
    searches = log_fields(read_table(spark, base_dir, "search_log"), ["user", "term"]).filter(nonempty(F.col("user")) & nonempty(F.col("term")))
    clicks = product_clicks(read_table(spark, base_dir, "product_click_log"))
    ads = log_fields(read_table(spark, base_dir, "ad_click_log"), ["date", "user"]).filter(nonempty(F.col("user")))
    step = [log.select("user", at, F.lit(i).alias("step")) for i, log in enumerate((searches, clicks, ads))]
    events = step[0].union(step[1]).union(step[2]).distinct()
    slot = F.floor(F.col("at") / F.lit(within_us))
    events = events.withColumn("slot", F.explode(F.when(F.col("step") == 0, F.array(slot)).otherwise(F.array(slot - 1, slot))))

    later = Window.partitionBy("user", "slot").orderBy(F.desc("at"), F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    is_step = lambda i, value: F.last(F.when(F.col("step") == i, value), ignorenulls=True).over(later)
    known = events.withColumn("ad", is_step(2, F.col("at"))).withColumn("click", is_step(1, F.struct("at", "ad")))
    in_time = lambda when: F.coalesce((when - F.col("at") <= within_us).cast("int"), F.lit(0))
    got = in_time(F.col("click.at")) + in_time(F.col("click.ad"))
    furthest = known.filter("step = 0").groupBy(utc_day(F.timestamp_micros("at")).alias("day"), "user").agg(F.max(got).alias("got"))
    return furthest.groupBy("day").agg(*[F.count_if(F.col("got") == i).alias(name) for i, name in enumerate(["searched", "clicked", "ad_clicked"])])
