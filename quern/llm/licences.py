"""Licence notices in documents, by similarity to known notices.

A text is reduced to lower-case words, across lines and paragraphs.  Where it shares enough word
bigrams with a licence template, windows of about the template's size are compared with it by
the Dice coefficient of their bigrams.  For a given least similarity, a window must share a
certain number of bigrams within a bounded length, so few places need a comparison.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.llm.licence_wordings import wordings

#: Notices and full texts by SPDX identifier; one licence may have several.
NOTICES = tuple(wordings())
WORD = re.compile(r"[^\W_]+")


def bigrams(text: str) -> set[tuple[str, ...]]:
    """Distinct pairs of adjacent words; a single word stands for itself."""
    words = WORD.findall(text.lower())
    return set(zip(words, words[1:])) if len(words) != 1 else {(words[0],)}


class Templates:
    """Notices to look for, with those that hold each bigram."""

    def __init__(self, notices: Sequence[tuple[str, str]], least: float):
        known = [(name, b, text) for name, text in notices if (b := bigrams(text))]
        self.ratio, self.least = least / (2 - least), least  # sizes further apart can't be similar enough
        self.names, self.pairs = [k[0] for k in known], [k[1] for k in known]
        self.lengths = [max(1, len(WORD.findall(k[2])) - 1) for k in known]
        self.holders: dict[tuple[str, ...], list[int]] = {}
        for i, pairs in enumerate(self.pairs):
            for pair in pairs:
                self.holders.setdefault(pair, []).append(i)
        self.single = any(len(pair) == 1 for pair in self.holders)

    def windows(self, text: str) -> Iterator[tuple[float, int, int, int]]:
        """``-score, notice, start, end`` of windows that are similar enough to a notice."""
        words = WORD.findall(text.lower())
        for pairs in [list(zip(words, words[1:]))] + [[(w,) for w in words]] * self.single:
            hits: dict[int, list[int]] = {}
            for at, pair in enumerate(pairs):
                for i in self.holders.get(pair, ()):
                    hits.setdefault(i, []).append(at)
            for i, at in hits.items():
                known, most = self.pairs[i], math.floor(self.lengths[i] / self.ratio + 1e-9)
                need = math.ceil(len(known) * self.ratio - 1e-9)
                starts = [a for a, b in zip(at, at[need - 1 :]) if b - a < most]
                for start in starts[:: max(1, len(known) // 32)]:  # the way back finds the exact start
                    end = start + longest(pairs[start : start + most], known)[1]
                    score, n = longest(pairs[max(0, end - most) : end][::-1], known)
                    if score >= self.least:
                        yield -score, i, end - n, end

    def found(self, text: str) -> dict[str, float]:
        """The best score of each licence.  Where windows overlap, the most similar notice counts
        (ties: the largest), and others only if half of their window or more is free of it.  Notices with an empty name compete but are not reported."""
        best: dict[str, float] = {}
        owners: dict[int, str] = {}
        for score, i, start, end in sorted(set(self.windows(text)), key=lambda w: (w[0], -len(self.pairs[w[1]]), self.names[w[1]], w[2])):
            name = self.names[i]
            if 2 * sum(owners.get(at, name) != name for at in range(start, end)) <= end - start:
                best.setdefault(name, -score)
                for at in range(start, end):
                    owners.setdefault(at, name)
        best.pop("", None)
        return best


def longest(pairs: Sequence[tuple[str, ...]], known: set[tuple[str, ...]]) -> tuple[float, int]:
    """The best Dice coefficient of ``known`` and the first so many ``pairs``, and their number."""
    seen: set[tuple[str, ...]] = set()
    shared, best = 0, (0.0, 0)
    for n, pair in enumerate(pairs, 1):
        if pair not in seen:
            seen.add(pair)
            if pair in known:
                shared += 1
                score = 2 * shared / (len(seen) + len(known))
                if score > best[0]:
                    best = (score, n)
    return best


def licence_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """``doc_id, licences`` for every row of ``docs`` (``doc_id, text``): each licence that some
    stretch of words resembles with a Dice coefficient of ``least`` (above 0) or more, with its
    best ``score``, in order of name.  A NULL or empty text has none."""
    templates = Templates(notices, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                best = templates.found(text.as_py() or "")
                out.append([{"licence": name, "score": score} for name, score in sorted(best.items())])
            yield pa.record_batch([batch["doc_id"], pa.array(out, kind)], names=["doc_id", "licences"])

    kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64())]))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, licences array<struct<licence: string, score: double>>")
