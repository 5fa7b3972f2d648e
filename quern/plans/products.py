"""Products as a network: which ones a wandering customer comes by most, and which go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.records import product_clicks
from quern.operators.ranking import number_rows
from quern.plans.audience import CLICKS_SQL
from quern.session import run_dir
from quern.sources.tables import read_table


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, so that later rounds do not compute it again."""
    folder = run_dir(df.sparkSession, "products")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def walk_shares(clicks: DataFrame, follow: float = 0.85, error: float = 2e-4) -> DataFrame:
    """``item, share``: how often an endless walk over ``clicks`` (``user, item``, one row a click) is at each item.

    From an item it goes, with probability ``follow``, to one of the users who clicked it and on to one
    of their clicks, otherwise to any item.  Rounds repeat until no share can be off by more
    than ``error`` of itself: what is still to come is at most follow / (1 - follow) times
    the last round's changes.  No item is a dead end, since its clicks lead back to it."""
    pairs = clicks.groupBy("user", "item").agg(F.count("*").alias("n"))
    fans = pairs.groupBy("item").agg(F.count("*").alias("fans"))
    totals = pairs.groupBy("user").agg(F.sum("n").alias("total"))
    edges = _kept(pairs.join(fans, "item").join(totals, "user").select("user", "item", (1 / F.col("fans")).alias("leave"), (F.col("n") / F.col("total")).alias("arrive")))
    items = edges.select("item").distinct().count()
    if not items:
        return edges.select("item", F.col("leave").alias("share"))
    shares = _kept(edges.select("item").distinct().withColumn("share", F.lit(1 / items)))
    while True:
        with_user = edges.join(shares, "item").groupBy("user").agg(F.sum(F.col("share") * F.col("leave")).alias("here"))
        moved = edges.join(with_user, "user").groupBy("item").agg(F.sum(F.col("here") * F.col("arrive")).alias("here"))
        after = moved.select("item", (follow * F.col("here") + (1 - follow) / items).alias("new"))
        both = _kept(after.join(shares, "item"))
        change, least = both.agg(F.sum(F.abs(F.col("new") - F.col("share"))), F.min("new")).first()
        shares = both.select("item", F.col("new").alias("share"))
        if change * follow / (1 - follow) <= error * least:
            return shares


def product_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products ranked by the share of steps that a random walk over users and their clicks spends there."""
    clicks = product_clicks(read_table(spark, base_dir, "product_click_log")).distinct()
    shares = walk_shares(clicks.select("user", F.struct("category", "product").alias("item")))
    flat = shares.select("item.category", "item.product", F.col("share").alias("importance"))
    return number_rows(flat, [F.desc("importance"), F.asc("category"), F.asc("product")], name="rank", dtype="int")


FREQUENT_SETS_SQL = f"""
WITH s AS (SELECT DISTINCT "user" AS u, category || ' ' || product AS p FROM ({CLICKS_SQL})),
t AS (SELECT count(DISTINCT u) AS total FROM s),
o AS (SELECT p, count(*) AS n FROM s, t GROUP BY p, total HAVING count(*) / total >= 0.05),
b AS (SELECT s.* FROM s JOIN o USING (p)),
sets AS (
  SELECT [p] AS products, count(*) AS users FROM b GROUP BY ALL
  UNION ALL SELECT [a.p, b.p], count(*) FROM b a JOIN b ON a.u = b.u AND a.p < b.p GROUP BY ALL
  UNION ALL SELECT [a.p, b.p, c.p], count(*) FROM b a JOIN b ON a.u = b.u AND a.p < b.p JOIN b c ON c.u = a.u AND b.p < c.p GROUP BY ALL
  UNION ALL SELECT [a.p, b.p, c.p, d.p], count(*) FROM b a JOIN b ON a.u = b.u AND a.p < b.p JOIN b c ON c.u = a.u AND b.p < c.p
                   JOIN b d ON d.u = a.u AND c.p < d.p GROUP BY ALL)
SELECT products, CAST(len(products) AS INTEGER) AS size, users, users / total AS share FROM sets, t WHERE users / total >= 0.05
"""


def frequent_sets(baskets: DataFrame, least: float, most: int) -> DataFrame:
    """``items, size, users, share``: every set of up to ``most`` items that a share of ``least`` of all users have.

    ``baskets`` has distinct ``user, item`` rows.  Users are numbered, and an item's users are bits in
    words of 64.  Sets grow by one item a round: two frequent sets that differ in their last item are
    joined, dropped if any smaller subset is not frequent, and counted by intersecting their
    words.  So no user's sets are listed, however many items they have."""
    numbered = number_rows(baskets.select("user").distinct(), [F.col("user")], name="number")
    total = numbered.count()
    place = F.col("number") - 1
    bits = baskets.join(numbered, "user").groupBy(F.array("item").alias("items"), F.shiftright(place, 6).alias("word"))
    words = _kept(bits.agg(F.bit_or(F.expr("shiftleft(1L, CAST((number - 1) % 64 AS INT))")).alias("bits")))

    def frequent(words: DataFrame) -> DataFrame:
        counts = words.groupBy("items").agg(F.sum(F.bit_count("bits")).cast("bigint").alias("users"))
        return _kept(counts.withColumn("share", F.col("users") / F.lit(total)).filter(F.col("share") >= least))

    sets = frequent(words)
    found = sets
    for size in range(1, most):
        a, b = (sets.select(F.slice("items", 1, size - 1).alias("start"), F.get("items", F.lit(size - 1)).alias(f"last_{x}"), F.col("items").alias(x)) for x in "ab")
        grown = a.join(b, "start").filter("last_a < last_b").select("a", "b", F.concat("a", F.array("last_b")).alias("items"))
        for left_out in range(size - 1):  # the subsets without one of the last two are a and b
            subset = F.concat(F.slice("items", 1, left_out), F.slice("items", left_out + 2, size))
            grown = grown.withColumn("subset", subset).join(sets.select(F.col("items").alias("subset")), "subset", "left_semi")
        of = lambda x: words.select(F.col("items").alias(x), "word", F.col("bits").alias(f"bits_{x}"))
        shared = grown.select("a", "b", "items").join(of("a"), "a").join(of("b"), ["b", "word"])
        words = _kept(shared.select("items", "word", F.col("bits_a").bitwiseAND(F.col("bits_b")).alias("bits")).filter("bits <> 0"))
        sets = frequent(words)
        found = found.union(sets)
    return found.select("items", F.size("items").alias("size"), "users", "share")


def frequent_product_sets(spark: SparkSession, base_dir: str, least: float = 0.05, most: int = 4) -> DataFrame:
    """All sets of up to ``most`` products (``category product``) clicked by at least ``least`` of all users."""
    clicks = product_clicks(read_table(spark, base_dir, "product_click_log"))
    baskets = clicks.select("user", F.concat_ws(" ", "category", "product").alias("item")).distinct()
    return frequent_sets(baskets, least, most).withColumnRenamed("items", "products")
