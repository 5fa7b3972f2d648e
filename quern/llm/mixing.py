"""Mixing sources to target weights.

A mix takes whole documents, some of them more than once, so that each source
contributes a set number of words.  Documents are hashed into blocks; a source's blocks
are put in a fixed shuffled order and drawn from the front, whole rounds first.  How
many blocks of each source every output shard receives is settled beforehand by halving
the shards again and again and splitting the block counts between the halves with a
multivariate hypergeometric draw: all quotas are exact, and shards look as if the drawn
blocks had been dealt out at random.  Only per-source numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
FITTING_ROUNDS = 5
BROADCAST_BLOCKS = 1 << 18  # a few dozen bytes each
GROUP_WORDS = 1 << 24  # in a task that shuffles a part of a shard


def count_words(text: Column) -> Column:
    """Words of ``text`` (separated by ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order (NULL last) weigh ``weights``, repeating, and share the
    sum of all sizes.  No target exceeds ``most`` times its source's size; what is cut
    off is shared again by weight until no target is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, open_, left = {}, {s for s in names if sizes[s]}, float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in names if s in open_)
        above = [s for s in names if s in open_ and left * weight[s] / total > most * sizes[s]]
        for s in above or sorted(open_, key=names.index):
            out[s] = most * sizes[s] if above else left * weight[s] / total
        if not above:
            break
        left -= sum(out[s] for s in above)
        open_ -= set(above)
    return {s: out.get(s, 0.0) for s in names}


def quotas(counts: Sequence[int], shards: int, rng: np.random.Generator) -> list[list[int]]:
    """Split ``counts`` blocks per source among ``shards``: one list of counts per shard.

    Shards differ by one block at most; a source's quotas add up to its count."""
    if shards == 1:
        return [list(counts)]
    left = shards // 2
    share = sum(counts) * left // shards
    drawn = rng.multivariate_hypergeometric(list(counts), share, method="marginals") if sum(counts) else np.zeros(len(counts), int)
    rest = [int(c - d) for c, d in zip(counts, drawn)]
    return quotas([int(d) for d in drawn], left, rng) + quotas(rest, shards - left, rng)


def block_of(docs: DataFrame, blocks: int, seed: int) -> Column:
    """A document's block, by a hash of its id and text size."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.octet_length("text")), F.lit(blocks)).cast("int")


def drawn_blocks(blocks: DataFrame, wanted: dict[str | None, float], shards: int, seed: int) -> DataFrame:
    """``source, block, copies``: the shard of every copy drawn of a block (0 to 3 of them).

    ``blocks`` has ``source, block, words``.  Each block is taken as many whole times as
    the target holds the source; the remainder is filled from the shuffled blocks that
    still fit, in a few passes, and ends within one small block of the target."""
    spark = blocks.sparkSession
    sizes = {r["source"]: r["words"] for r in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    whole = {s: int(wanted[s] // n) if n else 0 for s, n in sizes.items()}
    goals = [(s, whole[s], float(wanted[s] - whole[s] * n)) for s, n in sizes.items()]
    goal = spark.createDataFrame(goals, "_q_source string, whole int, room double")
    b = blocks.join(F.broadcast(goal), F.col("source").eqNullSafe(F.col("_q_source"))).withColumn("extra", F.lit(0))
    b = b.withColumn("turn", F.xxhash64(F.lit(seed + 1), "block"))
    for _ in range(FITTING_ROUNDS):
        fits = (F.col("extra") == 0) & (F.col("words") <= F.col("room"))
        line = Window.partitionBy("source", "fits").orderBy("turn", "block").rowsBetween(Window.unboundedPreceding, 0)
        b = b.withColumn("fits", fits).withColumn("upto", F.sum("words").over(line))
        b = b.withColumn("new", F.col("fits") & (F.col("upto") <= F.col("room")))
        b = b.withColumn("extra", F.when(F.col("new"), 1).otherwise(F.col("extra")))
        taken = F.sum(F.when(F.col("new"), F.col("words")).otherwise(0)).over(Window.partitionBy("source"))
        b = b.withColumn("room", F.col("room") - taken)
    b = stored(b.select("source", "block", "turn", (F.col("whole") + F.col("extra")).alias("n")).filter("n > 0"), "mixing")

    counts = {r["source"]: r["n"] for r in b.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    names = sorted(counts, key=lambda s: (s is None, s or ""))
    ends = np.cumsum(np.array(quotas([counts[s] for s in names], shards, np.random.default_rng(seed)), dtype=int).reshape(shards, -1), axis=0)
    upto = spark.createDataFrame([(s, ends[:, i].tolist()) for i, s in enumerate(names)], "_q_source string, ends array<bigint>")
    copies = b.select("source", "block", "turn", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    place = F.row_number().over(Window.partitionBy("source").orderBy("copy", "turn", "block"))
    dealt = copies.withColumn("place", place).join(F.broadcast(upto), F.col("source").eqNullSafe(F.col("_q_source")))
    shard = F.size(F.filter("ends", lambda end: end < F.col("place")))
    return dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list(shard)).alias("copies"))


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, shards: int = 64, blocks: int = 4096, seed: int = 0
) -> DataFrame:
    """What the mix takes of every row: all columns of ``docs`` plus ``_mix``, a struct of
    the row's ``size`` in words, its source's ``source_size`` and ``target``, and
    ``copies``, the output shard of each time the row is taken (empty: left out).

    ``docs`` needs ``doc_id, text, source``.  NULL sources form one source, the last; a
    NULL text has no words.  Exact copies are separate documents.  A source without words
    has target 0 and is left out.
    """
    rows = docs.select("*", F.struct(count_words(F.col("text")).alias("size"), block_of(docs, blocks, seed).alias("block")).alias("_q_mix"))
    sums = rows.groupBy(F.col("source"), F.col("_q_mix.block").alias("block")).agg(F.sum("_q_mix.size").alias("words"))
    sums = stored(sums, "mixing")
    sizes = {r["source"]: r["n"] for r in sums.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    wanted = targets(sizes, weights, most)
    drawn = drawn_blocks(sums, wanted, shards, seed).select(F.col("source").alias("_q_from"), F.col("block").alias("_q_block"), "copies")
    table = docs.sparkSession.createDataFrame([(s, int(sizes[s]), float(wanted[s])) for s in sizes], "_q_source string, _q_size bigint, _q_target double")
    drawn = stored(drawn, "mixing")
    out = rows.join(F.broadcast(drawn) if drawn.count() <= BROADCAST_BLOCKS else drawn, rows["source"].eqNullSafe(drawn["_q_from"]) & (rows["_q_mix.block"] == drawn["_q_block"]), "left")
    out = out.join(F.broadcast(table), rows["source"].eqNullSafe(table["_q_source"]))
    mixed = F.struct(
        F.col("_q_mix.size").alias("size"), F.col("_q_size").alias("source_size"), F.col("_q_target").alias("target"),
        F.coalesce(drawn["copies"], F.array().cast("array<int>")).alias("copies"),
    )
    return out.select(*[rows[c] for c in docs.columns], mixed.alias("_mix"))


def mixed_documents(docs: DataFrame, shuffled: bool = True, shards: int = 64, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, the output shards one
    after another and shuffled inside.

    Without ``shuffled``, rows stay where they are, for a later step that places them anyway."""
    taken = mix(docs, shards=shards, **options).select(*docs.columns, F.posexplode("_mix.copies").alias("_q_copy", "_q_shard"))
    if not shuffled:
        return taken.select(*docs.columns)
    words = docs.agg(F.sum(count_words(F.col("text")))).first()[0] or 0
    parts = 1 + words // (shards * GROUP_WORDS)
    turn = F.xxhash64("doc_id", "_q_copy", F.octet_length("text"))
    return taken.repartition("_q_shard", F.pmod(turn, F.lit(parts))).sortWithinPartitions("_q_shard", turn).select(*docs.columns)
