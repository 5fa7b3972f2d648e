"""Token-id files: ids ranked by frequency, in a byte-aligned variable-length code.

Frequent ids get small ranks, and a rank is stored in as few whole bytes as it needs.
The lengths of four ranks share one control byte; control bytes lie apart from the data,
so a reader looks all lengths up in a table at once and needs no loop over values.

A file is a sequence of frames, each an 8-byte length, that many bytes and a line feed.
The first frame holds the tokenizer ids in rank order (unsigned 32-bit), every further
one a block of documents: their number and that of their ids (two signed 64-bit
integers), ``doc_id`` and validity of each, ids in each (64-bit), control bytes, data.
All integers are little-endian.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quern.llm.storage import part_number, read_bytes, stored, write_bytes

LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)
CACHED_WORDS = 1 << 20
BLOCK_IDS = 1 << 20


@lru_cache(maxsize=1)  # a Python worker keeps what it has learnt for its next tasks
def word_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to its ids (unsigned 32-bit) for a tokenizer that splits
    at white space, drops it, ignores case and separates letters from punctuation.

    Such a tokenizer encodes each word on its own, so ids are kept per word; a word that
    ends in punctuation is looked up without it first."""
    tokenizer, known = Tokenizer.from_str(tokenizer_json), {}
    marks = string.punctuation.replace("'", "").encode()

    def encoded(word: bytes) -> bytes:
        if len(known) > CACHED_WORDS:
            known.clear()
        stem = word.rstrip(marks)
        if stem.isalpha() and stem.isascii():
            lower = stem.lower()
            if lower != word:
                found = (known.get(lower) or encoded(lower)) + (encoded_mark(word[len(stem) :]) if len(stem) < len(word) else b"")
                known[word] = found
                return found
        ids = tokenizer.encode(word.decode(), add_special_tokens=False).ids
        found = known[word] = np.array(ids, dtype="<u4").tobytes()
        return found

    def encoded_mark(mark: bytes) -> bytes:
        found = known.get(mark)
        return encoded(mark) if found is None else found

    def encode(text: bytes) -> bytes:
        words = text.split()
        found = list(map(known.get, words))
        if None in found:
            found = [encoded(w) if f is None else f for w, f in zip(words, found)]
        return b"".join(found)

    return encode


def packed(ranks: np.ndarray) -> bytes:
    """Control bytes and data of ``ranks``."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    four = np.zeros((len(ranks) + 3) // 4 * 4, dtype=np.uint8)
    four[: len(ranks)] = more
    control = four.reshape(-1, 4) @ np.array([1, 4, 16, 64], dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= more[:, None]]
    return control.astype(np.uint8).tobytes() + data.tobytes()


def unpacked(code: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks in ``code`` (bytes), found by looking control bytes up in ``LENGTHS``."""
    controls = (n + 3) // 4
    lengths = LENGTHS[code[:controls]].ravel()[:n]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    data = np.concatenate([code[controls:], np.zeros(3, np.uint8)])
    ranks = data[at].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= data[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _frame(body: bytes) -> bytes:
    return len(body).to_bytes(8, "little") + body


def _frames(content: bytes) -> Iterator[memoryview]:
    at, view = 0, memoryview(content)
    while at < len(view):
        size = int.from_bytes(view[at : at + 8], "little")
        yield view[at + 8 : at + 8 + size]
        at += size + 9


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """``doc_id, order_key, ids``: each text's ids and ``end_id``, as bytes of 16 or 32 bits an id."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(shared.value)
        for batch in batches:
            ids = [np.frombuffer(encode(t.as_py() or b"") + end, dtype="<u4").astype(kind).tobytes() for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["order_key"], pa.array(ids, pa.binary())], names=["doc_id", "order_key", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("order_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, order_key bigint, ids binary").withMetadata("ids", {"kind": kind})


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, file_bytes: int = 32 << 20) -> None:
    """Encode every text of ``docs`` (``doc_id, text``; NULL text: empty) and write the ids in
    ascending ``doc_id`` order (NULL first, equal ids by a hash of the text) to files of about
    ``file_bytes`` in ``folder``.

    ``tokenizer_json`` is the content of a tokenizer file as :func:`word_encoder` takes it.
    An empty table gives no document blocks.
    """
    encoded = encode_documents(docs, tokenizer_json, end_id)
    kind = encoded.schema["ids"].metadata["kind"]
    encoded = stored(encoded, "token-ids", "zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                more = np.bincount(np.frombuffer(ids.as_buffer(), dtype=kind), minlength=len(total))
                more[: len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    ranked = np.array([r["id"] for r in sorted(counts, key=lambda r: (-r["n"], r["id"]))], dtype="<u4")  # no longer than the vocabulary
    rank = np.zeros(int(ranked.max(initial=0)) + 1, dtype=np.uint32)
    rank[ranked] = np.arange(len(ranked))

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array([_frame(ranked.tobytes())], pa.binary())], names=["bytes"])
        for batch in batches:
            texts = [np.frombuffer(ids.as_buffer(), dtype=kind) for ids in batch["ids"]]
            sizes = np.array([len(t) for t in texts], dtype="<i8")
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_IDS)) + 1
            valid = np.array(batch["doc_id"].is_valid())
            doc_ids = batch["doc_id"].fill_null(0).to_numpy().astype("<i8")
            frames = []
            for a, b in zip([0, *cuts], [*cuts, len(texts)]):
                head = np.array([b - a, sizes[a:b].sum()], dtype="<i8").tobytes() + doc_ids[a:b].tobytes()
                frames.append(_frame(head + valid[a:b].tobytes() + sizes[a:b].tobytes() + packed(rank[np.concatenate(texts[a:b])])))
            yield pa.record_batch([pa.array(frames, pa.binary())], names=["bytes"])

    total = sum(r["n"] for r in counts)
    files = max(1, -(-2 * total // file_bytes))
    order = [F.col("doc_id").asc_nulls_first(), "order_key"]
    sorted_ids = encoded.repartitionByRange(files, *order).sortWithinPartitions(*order)
    write_bytes(sorted_ids.select("doc_id", "ids").mapInArrow(recode, "bytes binary"), "bytes", folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in token files: the number of
    ids before it in all files, its own, and a checksum of its ids (unsigned 32-bit)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                frames, before = _frames(content.as_buffer()), 0
                ranked = np.frombuffer(next(frames), dtype="<u4")
                for frame in frames:
                    docs, total = np.frombuffer(frame[:16], dtype="<i8").tolist()
                    doc_ids = np.frombuffer(frame[16 : 16 + 8 * docs], dtype="<i8")
                    valid = np.frombuffer(frame[16 + 8 * docs : 16 + 9 * docs], dtype=bool)
                    sizes = np.frombuffer(frame[16 + 9 * docs : 16 + 17 * docs], dtype="<i8")
                    ids = ranked[unpacked(np.frombuffer(frame[16 + 17 * docs :], dtype=np.uint8), total)]
                    ends = np.cumsum(sizes)
                    sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                    yield pa.record_batch(
                        [pa.array([path.as_py()] * docs), pa.array(doc_ids, mask=~valid), pa.array(before + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                        names=names,
                    )
                    before += total

    names = ["path", "doc_id", "at", "n_tokens", "ids_crc32"]
    found = stored(read_bytes(spark, folder).mapInArrow(decode, "path string, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint"), "token-ids")
    files = found.groupBy("path").agg(F.sum("n_tokens").alias("n"))  # one row per file
    earlier = Window.orderBy(part_number("path")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return found.join(offsets, "path").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
