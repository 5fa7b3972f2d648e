"""Finding benchmark passages in documents with a Wu-Manber multi-pattern search.

The patterns are runs of consecutive benchmark words.  A table tells for each pair of
adjacent words how far the search may move on without missing a pattern that holds the
pair; most pairs of a clean document occur in no pattern, so it moves on by nearly a
whole pattern at a time.  Where the table says 0, the pair's bucket, ordered by a hash of
the words before it, selects the patterns that are then compared word by word.
The search runs over word numbers, on many stretches of text at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.storage import stored

#: Lower-cases A-Z and blanks every ASCII character but letters and digits.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(128)) + bytes(range(128, 256))
LANES = 4096
SHIFT_BITS = 20


def words_of(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 ``text``: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


def _hash(ids: np.ndarray) -> np.ndarray:
    """A hash of each row of word numbers."""
    out = np.zeros(len(ids), dtype=np.uint64)
    for column in ids.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


class PatternTable:
    """Search tables for patterns of one length (an array of one row of word numbers each)."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(1 << SHIFT_BITS, self.length - self.block + 1, dtype=np.int32)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self._slot(patterns[:, end - self.block : end]), self.length - end)
        keys = self._key(patterns)
        order = np.argsort(keys, kind="stable")
        self.patterns, self.keys, self.number = patterns[order], keys[order], order

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (_hash(blocks) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def _key(self, windows: np.ndarray) -> np.ndarray:
        """The bucket of the last words, then a hash of the words before them."""
        suffix = self._slot(windows[:, self.length - self.block :]).astype(np.uint64) << np.uint64(64 - SHIFT_BITS)
        return suffix | (_hash(windows[:, : self.length - self.block]) >> np.uint64(SHIFT_BITS))

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all occurrences in ``ids``, and the number of the pattern at each."""
        n = len(ids) - self.length + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        bounds = np.linspace(0, n, min(LANES, n) + 1).astype(np.int64)
        at, stop, stops = bounds[:-1], bounds[1:], []
        while len(at):
            last = at + self.length
            step = self.shift[self._slot(np.stack([ids[last - k] for k in range(self.block, 0, -1)], axis=1))]
            stops.append(at[step == 0])
            at = at + np.maximum(step, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        found = np.concatenate(stops)
        windows = ids[found[:, None] + np.arange(self.length)]
        keys = self._key(windows)
        first, after = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        many = after - first
        which = np.repeat(np.arange(len(found)), many)
        tested = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
        same = (self.patterns[tested] == windows[which]).all(axis=1)
        return found[which[same]], self.number[tested[same]]


class Patterns:
    """All windows of a set of benchmark items, ready to search."""

    def __init__(self, items: Iterable[tuple[object, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        holders: dict[int, dict[tuple[int, ...], list]] = defaultdict(dict)
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                holders[size].setdefault(tuple(ids[i : i + size]), []).append(item)
        self.tables = [(PatternTable(np.array(list(found), dtype=np.int32)), list(found.values())) for found in holders.values()]

    def search(self, texts: Sequence[bytes | None]) -> list[tuple[int, list[tuple[int, int]], set]]:
        """For each text: its number of words, the covered stretches of words, the items found."""
        number, per_text, sizes = self.vocabulary.get, [], []
        for text in texts:
            found = words_of(text)
            sizes.append(len(found))
            per_text.append(np.fromiter((number(w, 0) for w in found), dtype=np.int32, count=len(found)))
            per_text.append(np.zeros(1, np.int32))  # in no pattern, so none runs on into the next text
        ids, starts = np.concatenate(per_text or [np.zeros(0, np.int32)]), np.cumsum([0, *[n + 1 for n in sizes]])
        spans, items = defaultdict(list), defaultdict(set)
        for table, holders in self.tables:
            at, which = table.search(ids)
            for text, start, pattern in zip((np.searchsorted(starts, at, "right") - 1).tolist(), at.tolist(), which.tolist()):
                spans[text].append((start - int(starts[text]), start - int(starts[text]) + table.length))
                items[text].update(holders[pattern])
        return [(n, merged(spans[i]) if i in spans else [], items[i] if i in items else set()) for i, n in enumerate(sizes)]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches joined where they touch or overlap, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(rows: Iterator, most_bytes: int) -> Iterator[list[tuple[object, bytes | None]]]:
    """Items in lists of about ``most_bytes`` of text."""
    block, size = [], 0
    for row in rows:
        block.append((row[0], row[1] and bytes(row[1])))
        size += len(row[1] or b"")
        if size >= most_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str], window: int = 10, most_bytes: int = 32 << 20
) -> DataFrame:
    """Columns ``keep`` of every row of ``docs`` plus ``_overlap``: a struct of ``n_words``,
    ``spans`` (covered stretches of words: start, end exclusive) and ``items`` (sorted
    ``item_id`` values as strings) with a window of ``window`` words in the text.

    ``docs`` needs ``text``; ``benchmark`` has ``item_id, text``.  An item shorter than a
    window is one window; one without words occurs nowhere.  A NULL text has no words; a
    NULL ``item_id`` marks words but is not listed.  The benchmark is sent to the tasks
    in blocks of ``most_bytes`` of text at most (plus one item), one search after another,
    so its size is not limited by a task's memory.
    """
    spark = docs.sparkSession
    empty = "named_struct('n_words', 0L, 'spans', array(), 'items', array())"
    kind = "struct<n_words: bigint, spans: array<struct<s: bigint, e: bigint>>, items: array<string>>"
    out = docs.select(*{*keep, "text"}, F.expr(f"cast({empty} as {kind})").alias("_overlap"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for k, block in enumerate(_blocks(items.toLocalIterator(), most_bytes) if benchmark.take(1) else [[]]):
        out = _searched(stored(out, "overlap") if k else out, spark.sparkContext.broadcast(Patterns(block, window)))
    return out.select(*keep, "_overlap")


def _searched(docs: DataFrame, patterns) -> DataFrame:
    """Add what one block of patterns finds to ``_overlap``."""
    names = docs.columns
    text, found = names.index("text"), names.index("_overlap")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(text).cast(pa.large_binary() if pa.types.is_large_string(batch.column(text).type) else pa.binary())]
            rows = []
            for old, (n, spans, items) in zip(batch.column(found).to_pylist(), patterns.value.search(texts)):
                if old["spans"]:
                    spans = merged([*spans, *((x["s"], x["e"]) for x in old["spans"])])
                items = sorted({*(x for x in items if x is not None), *old["items"]})
                rows.append({"n_words": n, "spans": [{"s": s, "e": e} for s, e in spans], "items": items})
            columns = list(batch.columns)
            columns[found] = pa.array(rows, type=batch.column(found).type)
            yield pa.record_batch(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a window of a benchmark item."""
    found = benchmark_overlap(docs, benchmark, docs.columns, window)
    return found.filter(F.size("_overlap.spans") == 0).select(*docs.columns)
