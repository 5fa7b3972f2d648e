"""Leaderboards over streams of message logs: searched terms, clicked products, user sessions.

Each ``start_*`` function takes a stream of ``msg_id, event_ts, line`` and writes results as
soon as their window or session is complete; the ``read_*`` function beside it returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from quern.functions.text import field, nonempty, space_tokens
from quern.streaming import sessions, windows
from quern.streaming.sinks import read_batches

WINDOW = "window_start timestamp, window_end timestamp"
TERM_COUNTS = f"{WINDOW}, term string, n long"
HOT_TERMS = f"{WINDOW}, rank int, term string, n long"
HOT_PRODUCTS = f"{WINDOW}, category string, rank int, product string, click_count long"
SESSIONS = "user string, session_start timestamp, session_end timestamp, events long"


def _read(spark: SparkSession, out_dir: str, columns: str) -> DataFrame:
    return read_batches(spark, out_dir, _parse_datatype_string(columns)).drop("batch_id")


def term_counts(searches: DataFrame, length: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Streaming counts of search terms (the second field of a line) per window."""
    term = field(space_tokens(F.col("line")), 1)
    return windows.windowed_counts(searches, {"term": term}, nonempty(term), length=length, slide=slide)


def start_term_counts(
    searches: DataFrame, out_dir: str, checkpoint: str, length: str = "60 seconds", slide: str = "10 seconds", **options
) -> StreamingQuery:
    """How often each term was searched in every sliding window."""
    return windows.start_window_counts(term_counts(searches, length, slide), ["term"], out_dir, checkpoint, **options)


def read_term_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, TERM_COUNTS)


def start_hot_terms(
    searches: DataFrame, out_dir: str, checkpoint: str, length: str = "60 seconds", slide: str = "10 seconds", n: int = 3, **options
) -> StreamingQuery:
    """The ``n`` most searched terms of every sliding window (ties: code-point order)."""
    return windows.start_window_top_n(term_counts(searches, length, slide), ["term"], [], "term", n, out_dir, checkpoint, **options)


def read_hot_terms(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, HOT_TERMS)


def start_hot_products(
    clicks: DataFrame, out_dir: str, checkpoint: str, length: str = "60 seconds", slide: str = "10 seconds", n: int = 3, **options
) -> StreamingQuery:
    """The ``n`` most clicked products of each category in every sliding window (clicks are
    ``user product category`` lines; ties: code-point order)."""
    parts = space_tokens(F.col("line"))
    product, category = field(parts, 1), field(parts, 2)
    counts = windows.windowed_counts(
        clicks, {"category": category, "product": product}, nonempty(product) & nonempty(category),
        length=length, slide=slide, count_col="click_count",
    )
    return windows.start_window_top_n(
        counts, ["category", "product"], ["category"], "product", n, out_dir, checkpoint, count_col="click_count", **options
    )


def read_hot_products(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, HOT_PRODUCTS)


def start_user_sessions(searches: DataFrame, out_dir: str, checkpoint: str, gap: str = "30 minutes", **options) -> StreamingQuery:
    """Each user's search sessions: searches less than ``gap`` apart belong together."""
    parts = space_tokens(F.col("line"))
    user, term = field(parts, 0), field(parts, 1)
    return sessions.start_sessions(sessions.sessions(searches, user, nonempty(user) & nonempty(term), gap=gap), out_dir, checkpoint, **options)


def read_user_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, SESSIONS)
