"""Byte-level pair encoding of whole texts, and back.

A pattern cuts a text into pieces.  In each piece, the neighbouring pair of byte strings
whose joined form ranks lowest in the vocabulary is merged, the leftmost one among equals,
until no pair is in the vocabulary.  A segment tree over the piece's bytes keeps that pair at
its root, so a merge costs a few updates up the tree, however long the piece is.  Many pieces
are merged side by side, one step of each at a time.

Ids are kept as bytes, each an unsigned 32-bit little-endian integer.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, words, numbers and signs, each with the space before it, and white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = 1 << 62
TREE_BYTES = 1 << 18  # bytes of pieces merged side by side
KEPT_CHARS = 1 << 24  # length of the words that a task remembers
TEXT_BYTES = 1 << 22  # of texts encoded together


def vocabulary(ranks: bytes) -> dict[bytes, int]:
    """The byte strings of a rank file (lines of base64 text and rank) with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class Merger:
    """Merges pieces of text by a vocabulary that has all 256 single bytes."""

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        self.ids = ids
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)])
        halves = ((ids.get(t[:cut]), ids.get(t[cut:]), i) for t, i in ids.items() for cut in range(1, len(t)))
        pairs = np.array(sorted((a << 32 | b, i) for a, b, i in halves if a is not None and b is not None) or [(-1, 0)])
        self.pairs, self.joined = pairs.T.copy()

    def __call__(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The ids of each of ``pieces``."""
        found, by_width = {}, {}
        for piece in pieces:
            if (whole := self.ids.get(raw := piece.encode())) is not None:
                found[piece] = whole.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), {})[piece] = raw
        for width, alike in by_width.items():
            names, raw, step = list(alike), list(alike.values()), max(1, TREE_BYTES // width)
            for at in range(0, len(raw), step):
                found.update(zip(names[at : at + step], self._merged(raw[at : at + step], width)))
        return found

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """For pairs of ids that start ``at`` a byte: the rank of their joined form, then the place, in one number."""
        pair = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.joined[place] * width + at, NO_PAIR)

    def _merged(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        places, length = np.arange(width), np.array([len(p) for p in pieces])
        ids = self.of_byte[np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)]
        live = places < length[:, None]  # where a part starts
        after, before = (np.tile(places + d, (len(pieces), 1)) for d in (1, -1))  # the parts beside it
        tree = np.full((len(pieces), 2 * width), NO_PAIR)
        tree[:, width:-1] = np.where(live[:, 1:], self._keys(ids[:, :-1], ids[:, 1:], places[:-1], width), NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        rows = np.arange(len(pieces))
        while len(rows := rows[tree[rows, 1] < NO_PAIR]):
            rank, start = np.divmod(tree[rows, 1], width)
            gone = after[rows, start]
            end, last = after[rows, gone], before[rows, start]
            ids[rows, start], live[rows, gone], after[rows, start] = rank, False, end
            inside = end < length[rows]
            before[rows[inside], end[inside]] = start[inside]
            # the pairs that the new part forms with its neighbours; its right half forms none any more
            new = self._keys(
                np.concatenate([rank, ids[rows, last]]), np.concatenate([ids[rows, end % width], rank]), np.concatenate([start, last]), width
            ).reshape(2, -1)
            nodes = np.stack([gone, start, np.where(last < 0, gone, last)]) + width
            tree[rows, nodes] = np.stack([np.full(len(rows), NO_PAIR), np.where(inside, new[0], NO_PAIR), np.where(last < 0, NO_PAIR, new[1])])
            level = width
            while level > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
                level >>= 1
        data, ends = ids[live].astype("<u4").tobytes(), 4 * np.cumsum(live.sum(axis=1))
        return (data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))


@lru_cache(maxsize=1)  # a Python worker keeps what it has learnt for its next tasks
def encoder(ranks: bytes, pattern: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids.

    A text is cut before every space that something other than white space follows, where the
    pattern always starts a new piece.  Each word found that way is encoded once."""
    merge, pieces, known, held = Merger(vocabulary(ranks)), regex.compile(pattern).findall, {}, 0
    cut, wide = re.compile(r" (?=\S)").split, re.compile(r" (?!\S)").search

    def learnt(words: Iterable[str], before: str) -> dict[str, bytes]:
        parts = {w: pieces(before + w) for w in words}
        ids = merge(set(chain.from_iterable(parts.values()))).__getitem__
        return {w: b"".join(map(ids, p)) for w, p in parts.items()}

    def encode(texts: list[str]) -> list[bytes]:
        nonlocal held
        words = [cut(t) if wide(t) else t.split(" ") for t in texts]
        first = [w.pop(0) for w in words]
        if held > KEPT_CHARS:
            known.clear()
            held = 0
        new = set().union(*words).difference(known)
        held += sum(map(len, new))
        known.update(learnt(new, " "))
        starts = learnt(set(first), "")
        return [starts[f] + b"".join(map(known.__getitem__, w)) for f, w in zip(first, words)]

    return encode


@lru_cache(maxsize=1)
def decoder(ranks: bytes) -> Callable[[bytes], bytes]:
    """A function from ids to the bytes they stand for."""
    token = {i: t for t, i in vocabulary(ranks).items()}.__getitem__
    return lambda ids: b"".join(map(token, np.frombuffer(ids, dtype="<u4").tolist()))


def _with_columns(df: DataFrame, source: str, names: list[str], ranks: bytes, function: Callable[[bytes, list[bytes]], list[list[bytes]]]) -> DataFrame:
    """Add or replace binary columns ``names``, which ``function(ranks, values)`` makes of ``source``, NULL read as empty."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["_0"]), 0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES)) + 1  # a few large texts or many small ones
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(a, b - a)
                made = function(shared.value, [v or b"" for v in part["_0"].to_pylist()]) if b > a else [[]] * len(names)
                yield pa.record_batch([part["row"], *[pa.array(m, pa.binary()) for m in made]], names=columns)

    columns = ["row", *[f"_{i}" for i in range(len(names))]]
    kept = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in names])
    rows = df.select(kept.alias("row"), F.col(source).cast("binary").alias("_0"))
    schema = rows.select("row").schema
    for c in columns[1:]:
        schema = schema.add(c, "binary")
    return rows.mapInArrow(run, schema).select("row.*", *[F.col(c).alias(n) for c, n in zip(columns[1:], names)])


def with_ids(docs: DataFrame, ranks: bytes, pattern: str = PIECES, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add ``ids``, the encoded ``text``, to every row of ``docs``.

    ``ranks`` is the content of a rank file that has all 256 single bytes.  A NULL text is encoded
    like an empty one, to no ids; bytes that are not UTF-8 count as U+FFFD.  Text that looks like a
    special token is ordinary text.  ``decoded`` names a further column for the bytes that the ids
    stand for, made in the same pass.  Existing columns of these names are replaced, others stay,
    and so do repeated rows.  Letters that came with a newer Unicode version than another encoder
    knows may be cut into pieces differently there.
    """

    def function(ranks: bytes, texts: list[bytes]) -> list[list[bytes]]:
        ids = encoder(ranks, pattern)([t.decode(errors="replace") for t in texts])
        return [ids, list(map(decoder(ranks), ids))] if decoded else [ids]

    return _with_columns(docs, text, ["ids", decoded] if decoded else ["ids"], ranks, function)


def with_bytes(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add or replace ``decoded``, the bytes that ``ids`` stand for; NULL ids give none."""
    return _with_columns(encoded, "ids", ["decoded"], ranks, lambda ranks, ids: [list(map(decoder(ranks), ids))])
