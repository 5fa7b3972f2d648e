"""How the sources of a language differ in the terms they use.

A source's share of a term is its smoothed relative frequency in billionths.  Two sources are
as far apart as their shares of all terms differ in sum.

The terms of a language are numbered, and every source has a binary tree over the numbers
with its counts as leaves.  Equal subtrees are one node, for all sources of a block of terms.
The trees of two sources are walked down together.  Most of what they have in common, such as
terms that neither uses, meets as the same pair of nodes over and over; each pair is followed
and priced once, with the number of places where it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.llm.storage import stored
from quern.operators.ranking import number_rows, top_n_per_group

#: Terms are runs of letters A to Z, lower-cased, and characters beyond ASCII; all else becomes a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
HELD_TERMS = 1 << 19
SCALE, SMOOTHING = 10**9, 5
BLOCK = 1 << 12  # terms of a tree; a power of two
PAIRED = 1 << 8  # trees compared with another at once


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents that have it.

    Each task adds up its own documents first and passes sums on before they take much memory."""
    names = ["lang", "source", "term", "n", "docs"]

    def sums(held: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in held.items():
            labels = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
            yield pa.record_batch([*labels, pa.array(n, pa.binary()), pa.array(n.values(), pa.int64()), pa.array(map(documents.get, n), pa.int64())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                n, documents = held.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(TERM_BYTES).split()
                n.update(terms)
                documents.update(set(terms))
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from sums(held)
                held.clear()
        yield from sums(held)

    parts = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(run, "lang string, source string, term binary, n bigint, docs bigint")
    return parts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Trees over the rows of ``counts``, whose width is a power of two: the root of each row, the
    left and right children of the nodes of each level from the top, and the leaves' counts.

    Nodes of a level are numbered by what is below them, so equal subtrees are the same node."""
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        size = int(nodes.max()) + 1
        children, nodes = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        nodes = nodes.reshape(len(counts), -1)
        levels.insert(0, (children // size, children % size))
    return nodes[:, 0], levels, leaves


def differences(first: int, others: np.ndarray, roots: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], shares: np.ndarray) -> np.ndarray:
    """Summed differences between the ``shares`` (by source and leaf) of ``first`` and each of ``others``."""
    turn, a, b = np.arange(len(others)), np.repeat(roots[first], len(others)), roots[others]
    times = np.ones(len(others), np.int64)
    for left, right in levels:
        size = len(left) + 1
        pairs, place = np.unique((turn * size + a) * size + b, return_inverse=True)
        times = np.bincount(place, weights=times).astype(np.int64)
        turn, a, b = pairs // size // size, pairs // size % size, pairs % size
        turn, times = np.tile(turn, 2), np.tile(times, 2)
        a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
    found = np.zeros(len(others), np.int64)
    np.add.at(found, turn, times * np.abs(shares[first, a] - shares[others[turn], b]))
    return found


def _block_differences(block: pa.Table) -> pa.Table:
    """``lang, source, other, value`` for every two sources of a block of terms.

    A row without a place ``at`` tells a source's total ``n`` and the language's number of ``terms``."""
    heads = block.filter(pc.is_null(block["at"]))
    cells = block.filter(pc.is_valid(block["at"]))
    sources, terms = heads["source"].combine_chunks(), heads["terms"][0].as_py()
    counts = np.full((len(sources), BLOCK), -1)  # beyond the last term
    counts[:, : terms - BLOCK * heads["block"][0].as_py()] = 0
    counts[pc.index_in(cells["source"], sources).to_numpy(), cells["at"].to_numpy()] = cells["n"].to_numpy()
    roots, levels, leaves = shared_trees(counts)
    whole = heads["n"].to_numpy().astype(object)[:, None] + SMOOTHING * terms  # products may pass 64 bits
    shares = np.where(leaves < 0, 0, 1 + SCALE * (leaves.astype(object) + SMOOTHING) // np.maximum(whole, 1)).astype(np.int64)
    found = [(np.repeat(i, len(o)), o, differences(i, o, roots, levels, shares)) for i in range(len(sources)) for at in range(i + 1, len(sources), PAIRED) for o in [np.arange(at, min(at + PAIRED, len(sources)))]]
    a, b, value = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 3, *found))
    return pa.table({"lang": pa.array([heads["lang"][0].as_py()] * len(a), pa.string()), "source": sources.take(pa.array(a)), "other": sources.take(pa.array(b)), "value": value})


def _share(n: str, whole: str) -> Column:
    return F.expr(f"1 + ({SCALE}BD * ({n} + {SMOOTHING})) div ({whole} + {SMOOTHING} * terms)")


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> tuple[DataFrame, DataFrame]:
    """Compare all sources of each language in ``docs`` (``text, lang, source``; NULL: empty).

    Only terms in at least ``least_docs`` documents of the language count.  Returns

    * ``lang, source, other, value``: how far apart every two sources are, in both directions (0
      if no term counts);
    * ``lang, source, term, value, rank``: the ``top`` terms by which a source's share exceeds that of
      its whole language.

    Repeated rows count each time, other columns are ignored, and an empty table gives none.
    The result has a row for every two sources of a language; a task holds the counts of all
    its sources for one block of terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs)
    numbered = number_rows(kept.drop("docs"), [F.col("term")], by=["lang"], name="number")
    cells = stored(counts.drop("docs").join(numbered, ["lang", "term"]), "term-counts")

    langs = numbered.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = stored(groups, "term-counts")  # one row for each source of a language

    place = F.col("number") - 1
    blocks = cells.select("lang", F.floor(place / BLOCK).alias("block"), "source", (place % BLOCK).alias("at"), "n", F.lit(None).cast("bigint").alias("terms"))
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / BLOCK)))
    heads = groups.select("lang", each.alias("block"), "source", F.lit(None).cast("bigint").alias("at"), F.col("total").alias("n"), "terms")
    apart = blocks.union(heads).groupBy("lang", "block").applyInArrow(_block_differences, "lang string, source string, other string, value bigint")
    apart = apart.union(apart.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    apart = apart.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))

    above = cells.join(groups, ["lang", "source"]).withColumn("value", _share("n", "total") - _share("in_lang", "lang_total")).filter("value > 0")
    marked = top_n_per_group(above.select("lang", "source", "term", "value"), ["lang", "source"], [F.desc("value"), F.asc("term")], top)
    return apart, marked


def ranked_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Both results of :func:`source_divergence` as ``lang, source, part, item, value, rank``: other
    sources (``pair``), the furthest first, and marked terms (``term``)."""
    apart, marked = source_divergence(docs, least_docs, top)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("other"))
    pairs = apart.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", F.row_number().over(order).alias("rank"))
    return pairs.union(marked.select("lang", "source", F.lit("term"), "term", "value", "rank"))
