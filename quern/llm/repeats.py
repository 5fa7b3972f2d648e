"""Cutting passages that an earlier document already has.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
smaller id.  The work is split so that equal strings meet without sending every string
through a shuffle:

1. Each string of ``LENGTH`` bytes has an anchor, its ``GRAM`` bytes with the smallest hash.
   Equal strings have equal anchors, and neighbouring strings mostly share theirs, so a
   text has few.  Anchors that occur in one document only are dropped.
2. The stretches of text around the remaining anchors are shuffled by anchor and laid out
   as rows of a matrix, anchors below one another.  Equal strings now start in the same
   column.  A task that has sent a stretch keeps later copies of it back: their strings are
   repeats already.  Stretches of an anchor that very many documents have are cut into
   single strings and shuffled by those, so that no task receives them all.
3. Each task sorts the suffixes of its rows column by column from the right.  A round adds
   one symbol to every row: the symbols before the sorted suffixes (the column's
   Burrows-Wheeler transform) are sorted stably, which orders the longer suffixes, and
   lengths of common prefixes follow from the last round's.  Columns lie in files that
   are written and read in sequence; only the order and the prefix lengths stay in memory.
   Where neighbours share ``LENGTH`` bytes or more, their strings are equal.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.storage import stored

LENGTH = 50
GRAM = 16
PLACES = LENGTH - GRAM + 1  # where an anchor can start within a string
COLUMNS = PLACES - 1 + LENGTH
BYTES_AT_ONCE = 1 << 18  # arrays over these bytes stay in the processor cache
PLACE_BITS = 40
TURNS = 64  # tasks that share the occurrences of a very common anchor
STRETCHES_REMEMBERED = 1 << 17  # per task; a forgotten one is only sent again


def anchors(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of the texts ``flat[start:end]`` (UTF-8 bytes): for each run of strings with one
    anchor, the text's number, first and last string start, anchor place and anchor hash."""
    if len(flat) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    grams = (flat.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < GRAM:
        grams = grams[:-size] * np.uint64(0xD6E8FEB86659FD93 + 2 * size) + grams[size:]
        size *= 2
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = (grams << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)  # ties: the leftmost
    size = 1
    while 2 * size <= PLACES:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < PLACES:
        least = np.minimum(least[: size - PLACES], least[PLACES - size :])
    at = (least & place).astype(np.int64)
    counts = np.maximum(ends - starts - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(starts)), counts)
    string = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)
    new = np.flatnonzero(np.r_[True, (np.diff(at[string]) != 0) | (np.diff(text) != 0)]) if len(text) else np.empty(0, np.int64)
    last = np.r_[new[1:], len(text)][: len(new)] - 1
    return text[new], string[new], string[last], at[string[new]], grams[at[string[new]]].view(np.int64)


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of whole texts of about ``BYTES_AT_ONCE``: first, after last, bytes, starts, ends."""
    sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
    first, held = 0, 0
    for i, size in enumerate(sizes, 1):
        held += size
        if held >= BYTES_AT_ONCE or i == len(sizes):
            ends = np.cumsum(sizes[first:i])
            flat = np.frombuffer(b"".join(t.as_py() or b"" for t in texts[first:i]), dtype=np.uint8)
            yield first, i, flat, ends - sizes[first:i], ends
            first, held = i, 0


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges in order of owner and start, those of one owner that overlap or touch made one."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    far = owner << PLACE_BITS  # owners lie one behind the other on one line
    reach = np.maximum.accumulate(far + end)
    first = np.flatnonzero(np.r_[np.ones(min(1, len(far)), bool), (far + start)[1:] > reach[:-1]])
    return owner[first], start[first], (reach[np.r_[first[1:], len(far)] - 1] - far[first] if len(far) else end)


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """``anchor, doc_id`` of every anchor run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, _, flat, starts, ends in _pieces(batch["text"]):
                text, _, _, _, anchor = anchors(flat, starts, ends)
                yield pa.record_batch([pa.array(anchor), pa.array(ids[first + text])], names=["anchor", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "anchor bigint, doc_id bigint")


def _stretches(docs: DataFrame) -> DataFrame:
    """The text around each anchor listed in ``shared``: ``meet`` (equal strings have equal values),
    ``doc_id, text_hash, at`` (where the stretch starts in the text), ``size``, ``lead`` (its first
    column) and ``bytes``, which are NULL if this task has sent them for an earlier document.

    Around anchors that are in ``crowded`` too, each string is a stretch of its own."""

    names = ["meet", "doc_id", "text_hash", "at", "size", "lead", "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, int] = {}
        for batch in batches:
            ids, hashes = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            for first, after, flat, starts, ends in _pieces(batch["text"]):
                text, begin, last, place, anchor = found = anchors(flat, starts, ends)
                kept = _listed(batch["shared"][first:after], text, anchor)
                text, begin, last, place, anchor = found = [x[kept] for x in found]
                crowded, body = _listed(batch["crowded"][first:after], text, anchor), flat.tobytes()
                parts, repeat = _new_parts(body, begin, last, ids[first + text], sent)
                owner, start, end = merged(text[repeat], begin[repeat], last[repeat] + LENGTH)
                rows = [(owner, start, end - LENGTH, start, owner, np.ones(len(owner), bool), [None] * len(owner))]
                whole, split = ~repeat & ~crowded, ~repeat & crowded
                rows.append((*(x[whole] for x in found), repeat[whole], [p for p, w in zip(parts, whole.tolist()) if w]))
                if split.any():
                    times = (last - begin + 1)[split]
                    text, begin, last, place, anchor = (np.repeat(x[split], times) for x in found)
                    begin += np.arange(len(begin)) - np.repeat(np.cumsum(times) - times, times)
                    parts, repeat = _new_parts(body, begin, begin, ids[first + text], sent)
                    strings = np.array([xxhash.xxh64_intdigest(p) for p in parts], dtype=np.uint64).view(np.int64)
                    rows.append((text, begin, begin, place, strings, repeat, parts))
                if len(sent) > STRETCHES_REMEMBERED:
                    sent.clear()
                for text, begin, last, place, meet, repeat, parts in rows:
                    doc = ids[first + text]
                    columns = [np.where(repeat, doc, meet), doc, hashes[first + text], begin - starts[text]]
                    columns += [(last + LENGTH - begin).astype(np.int32), (begin - place + PLACES - 1).astype(np.int32)]
                    yield pa.record_batch([*map(pa.array, columns), pa.array(parts, pa.binary(), mask=repeat)], names=names)

    return docs.mapInArrow(run, "meet bigint, doc_id bigint, text_hash bigint, at bigint, size int, lead int, bytes binary")


def _new_parts(body: bytes, begin: np.ndarray, last: np.ndarray, docs: np.ndarray, sent: dict[bytes, int]) -> tuple[list[bytes], np.ndarray]:
    """The bytes of each stretch, and whether an earlier document's are in ``sent``; adds those that are new."""
    parts = [body[a:b] for a, b in zip(begin.tolist(), (last + LENGTH).tolist())]
    return parts, docs > np.array([sent.setdefault(p, d) for p, d in zip(parts, docs.tolist())], dtype=np.int64)


def _listed(lists: pa.Array, text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether each anchor is in the list of its text."""
    values = [x.values.to_numpy() for x in lists]
    owner, mark = np.repeat(np.arange(len(values)), [len(x) for x in values]), np.int64(0x1E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        return np.isin(anchor + text * mark, np.concatenate(values) + owner * mark)


def earlier_strings(columns: Iterator[np.ndarray], docs: np.ndarray, lead: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For aligned rows, whether the string that starts in each of the first ``PLACES`` columns
    also occurs, in that column, in a row of a smaller document.

    ``columns`` gives the rows' symbols column by column from the last to the first; row i has
    text in columns ``lead[i]`` to ``lead[i] + sizes[i]``."""
    n = len(docs)
    order, common = np.arange(n), np.zeros(n, dtype=np.uint8)
    found, nobody = np.zeros((PLACES, n), dtype=bool), np.iinfo(np.int64).max
    for column, symbols in zip(range(COLUMNS - 1, -1, -1), columns):
        transform = symbols[order]
        turn = np.argsort(transform, kind="stable")
        counts = np.bincount(transform, minlength=256)
        longer, done = np.zeros(n, dtype=np.uint8), 0
        for count in counts[counts > 0].tolist():
            same = turn[done : done + count]
            if count > 1:  # the shortest common prefix on the way from one to the next
                least = np.minimum.reduceat(common[: same[-1] + 1], same[:-1] + 1)
                longer[done + 1 : done + count] = np.minimum(least, LENGTH - 1) + 1
            done += count
        order, common = order[turn], longer
        if column < PLACES:
            whole = (lead[order] <= column) & (column + LENGTH <= lead[order] + sizes[order])
            groups = np.flatnonzero(common < LENGTH)
            first = np.minimum.reduceat(np.where(whole, docs[order], nobody), groups)
            found[column, order] = whole & (docs[order] > np.repeat(first, np.diff(np.r_[groups, n])))
    return found


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges (``start, end``) of strings that an earlier document has, from aligned stretches."""
    names = ["doc_id", "text_hash", "at", "lead", "size"]
    ranges = ["doc_id", "text_hash", "start", "end"]
    held: list[list[np.ndarray]] = []
    with tempfile.TemporaryDirectory() as folder:
        files = [open(f"{folder}/{c}", "w+b") for c in range(COLUMNS)]
        for batch in batches:
            known = batch.filter(batch["bytes"].is_null())
            yield pa.record_batch([*(known[c] for c in names[:3]), pc.add(known["at"], known["size"].cast("int64"))], names=ranges)
            batch = batch.filter(batch["bytes"].is_valid())
            sizes, lead = (batch[c].to_numpy().astype(np.int64) for c in ("size", "lead"))
            flat = np.frombuffer(b"".join(batch["bytes"].to_pylist()), dtype=np.uint8)
            rows = np.zeros((COLUMNS, len(sizes)), dtype=np.uint8)
            within = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rows[np.repeat(lead, sizes) + within, np.repeat(np.arange(len(sizes)), sizes)] = flat
            for file, column in zip(files, rows):
                file.write(column.tobytes())
            held.append([batch[c].to_numpy().astype(np.int64) for c in names])
        if any(len(x[0]) for x in held):
            doc, text_hash, at, lead, sizes = (np.concatenate(x) for x in zip(*held))
            for file in files:
                file.seek(0)
            found = earlier_strings((np.frombuffer(f.read(), dtype=np.uint8) for f in reversed(files)), doc, lead, sizes)
            edge = np.zeros((1, len(doc)), dtype=bool)
            change = np.diff(np.concatenate([edge, found, edge]).T.astype(np.int8), axis=1)
            (row, start), (_, end) = np.nonzero(change == 1), np.nonzero(change == -1)
            begin = at[row] - lead[row]
            for i in range(0, len(row), 100_000):
                part = slice(i, i + 100_000)
                columns = [doc[row[part]], text_hash[row[part]], (begin + start)[part], (begin + end)[part] + LENGTH - 1]
                yield pa.record_batch([pa.array(c) for c in columns], names=ranges)
        for file in files:
            file.close()


def without_repeats(docs: DataFrame, passes: int = 2, crowds: int = 1000) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` are the byte ranges cut (``start, end``, in order, not touching), ``kept`` the bytes
    left, which may end inside a character.  Matches are judged on the texts as given and
    never run across documents.  Rows with one ``doc_id`` do not cut each other; a row without
    ``doc_id`` stays whole and cuts nothing.  A NULL text is empty.  The anchors are dealt with in
    ``passes`` shares, one after another: more of them need less disk for shuffles at a time.
    Anchors that make up more than 1 / ``crowds`` of all occurrences (so there are fewer than
    ``crowds``) are spread over tasks.  Neither option changes the result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), text.alias("text"))
    known = rows.filter(F.col("doc_id").isNotNull() & (F.length("text") >= LENGTH))
    found = _anchor_rows(known)
    several = found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).filter("a < b")
    several = stored(several.select("anchor", "n"), "repeats")
    many = F.col("n") * crowds > (several.agg(F.sum("n")).first()[0] or 0)
    crowded = several.filter(many).select("anchor", F.lit(True).alias("crowded"))
    turns = F.when(many, F.sequence(F.lit(0), F.lit(TURNS - 1))).otherwise(F.array(F.lit(0)))
    turn = F.when(F.col("crowded"), F.pmod("doc_id", F.lit(TURNS)).cast("int")).otherwise(0).alias("turn")
    found = found.join(F.broadcast(crowded), "anchor", "left").select("doc_id", "anchor", "crowded", turn)
    shared = found.join(several.select("anchor", F.explode(turns).alias("turn")), ["anchor", "turn"]).groupBy("doc_id").agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded")
    )
    shared = stored(shared, "repeats")
    parts = []
    for k in range(passes):
        share = F.filter("shared", lambda anchor: F.pmod(anchor, F.lit(passes)) == k)
        stretches = _stretches(known.join(shared.select("doc_id", share.alias("shared"), "crowded"), "doc_id"))
        found = stretches.repartition("meet").mapInArrow(_repeated, "doc_id bigint, text_hash bigint, start bigint, end bigint")
        parts.append(stored(found, "repeats"))
    ranges = reduce(DataFrame.union, parts).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ranges"]
            found, sizes = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            owner, start, end = merged(np.repeat(np.arange(len(sizes)), sizes), *(found.field(i).to_numpy() for i in range(2)))
            offsets = np.searchsorted(owner, np.arange(len(sizes) + 1)).tolist()
            starts, ends, kept = start.tolist(), end.tolist(), []
            for body, a, b in zip(batch["text"], offsets, offsets[1:]):
                body = body.as_py()
                kept.append(b"".join(body[x:y] for x, y in zip([0, *ends[a:b]], [*starts[a:b], len(body)])) if b > a else body)
            spans = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(start), pa.array(end)], fields=list(span)))
            yield pa.record_batch([batch["doc_id"], pc.binary_length(batch["text"]).cast("int64"), spans, pa.array(kept, pa.binary())], schema=kinds)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kinds = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())])
    joined = rows.join(ranges, ["doc_id", "text_hash"], "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
