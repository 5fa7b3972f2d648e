"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word shingles' hashes
have it set, so texts that share most shingles differ in few bits.  To find all pairs
within ``distance`` bits, the 64 bits are cut into ``distance + 2`` blocks: such a pair
differs in ``distance`` blocks at most and so agrees in two whole blocks.  Each
fingerprint is therefore sent to one bucket for every choice of two blocks, and only
fingerprints in one bucket are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.components import connected_components
from quern.llm.storage import stored

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of UTF-8 ``text``: A-Z lower-cased, words split at ASCII white
    space, shingles hashed with XXH64.  A text shorter than a shingle is one shingle;
    one without words has fingerprint zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - shingle)].tolist()]
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    ones, one_hash = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), HASHES_AT_ONCE):
        part = [one_hash(joined[a:b], SEED) for a, b in zip(starts[i : i + HASHES_AT_ONCE], stops[i : i + HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        ones += np.count_nonzero(bits, axis=0)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash`` (of the text, to tell rows with one id apart) and
    ``fingerprint`` (signed) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(prints.view(np.int64))], names=names)

    names = ["doc_id", "text_hash", "fingerprint"]
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, text_hash bigint, fingerprint bigint")


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within ``distance`` bits that connect whatever all such links connect.

    Searches breadth first and compares each fingerprint only with those not reached yet,
    so a dense group costs little and yields one link less than it has members."""
    links, left = [], prints
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            one = front.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                found = left[near]
                links += [(int(one), int(x)) for x in found]
                front += list(found)
                left = left[~near]
    return links


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between distinct ``fingerprint`` values whose components are those
    of all pairs within ``distance`` bits."""
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = np.array([x | y for x, y in combinations(block, 2)], dtype=np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    buckets = prints.select("fingerprint", F.explode(keys).alias("k")).select("k.choice", "k.bits", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choice, bits, held = (np.empty(0, dtype=np.int64) for _ in range(3))
        for batch in chain(batches, [None]):  # None: no rows follow
            if batch is not None:
                more = [batch[i].to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)]
                choice, bits, held = (np.concatenate(x) for x in zip((choice, bits, held), more))
            starts = np.flatnonzero(np.r_[True, (np.diff(choice) != 0) | (np.diff(bits) != 0)]) if len(held) else np.empty(0, int)
            ends = np.r_[starts[1:], len(held)] if batch is None else starts[1:]  # the last bucket may go on
            links = []
            for k in np.flatnonzero(ends - starts[: len(ends)] > 1):
                links += spanning_links(held[starts[k] : ends[k]].view(np.uint64), distance)
            rest = int(ends[-1]) if len(ends) else 0
            choice, bits, held = choice[rest:], bits[rest:], held[rest:]
            both = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    return buckets.repartition("choice", "bits").sortWithinPartitions("choice", "bits").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in ``distance`` bits or fewer are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Groups without any id
    share a NULL there, and an id on two texts can name two groups; ``component``, the
    group's smallest fingerprint, tells all groups apart.  Copies share a
    fingerprint and are grouped by it, so a group of copies costs one comparison however
    large it is.  A NULL text counts as empty (fingerprint zero, linked like any other);
    a NULL ``doc_id`` never names a component unless all its documents lack one.
    """
    prints = stored(with_fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    first = stored(first, "fingerprints")
    groups = connected_components(near_fingerprints(first, distance))
    grouped = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(named, "component").select("fingerprint", "component", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: that with the smallest
    ``doc_id`` (NULL last)."""
    found = near_duplicates(docs, shingle, distance)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "text_hash")
    kept = found.groupBy("component").agg(F.min(key).alias("k")).select(
        F.col("k.no_id").alias("_q_no_id"), F.col("k.id").alias("_q_id"), F.col("k.text_hash").alias("_q_hash")
    )
    keys = ["_q_no_id", "_q_id", "_q_hash"]
    keyed = docs.select(
        "*",
        F.col("doc_id").isNull().alias("_q_no_id"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("_q_id"),
        F.xxhash64("text").alias("_q_hash"),
    )
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
