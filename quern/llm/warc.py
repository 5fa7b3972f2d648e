"""Web archives (WARC 1.1) compressed with a shared Zstandard dictionary.

Web pages repeat much of their markup, which a compressor that sees one record at a time
cannot use.  A dictionary built from some of the records gives every record that shared
text, while each record remains a frame of its own and can be read alone.  Each file
starts with the dictionary in a frame that ordinary decompressors skip.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.storage import read_bytes, sampled, write_bytes

DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, as text: the writer puts it between records.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEVEL = 6


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'none' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record: a response with its payload, or, if ``refers_to`` names the page
    that holds the same payload, a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%:/?#[]@!$&'()*+,;=~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary from sample records; with too few to train one, their text."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(records) or record(None, None, b"", None, ""))[-size:]


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", samples: int = 500, sample_bytes: int = 16 << 10, dictionary_bytes: int = 64 << 10
) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to ``.warc.zst`` data
    in ``folder``, one file per partition.

    Of pages with equal payloads, that with the largest ``page_id`` is written whole and the
    others refer to it; rows that repeat its id are written whole as well, and so are
    rows without any id to refer to.  A NULL ``html`` is an empty payload.  The dictionary is
    built from ``samples`` pages picked by a hash of their id: up to ``sample_bytes`` each,
    from a hashed offset, so that markup far down in long pages counts too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = rows.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).filter("n > 1")
    refers_to = F.when(F.col("last") != F.coalesce("page_id", F.col("last") - 1), F.col("last"))
    rows = rows.join(copies, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    picked = sampled(pages.select("page_id", "url", "html"), samples, "page_id", "url")
    offset = F.pmod(F.xxhash64("page_id", "url"), F.greatest(F.length(payload) - sample_bytes, F.lit(0)) + 1).cast("int")
    chosen = picked.select("page_id", "url", F.substring(payload, offset + 1, F.lit(sample_bytes)).alias("payload")).collect()
    dictionary = build_dictionary([record(r["page_id"], r["url"], bytes(r["payload"]), None, date) for r in chosen], dictionary_bytes)
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = struct.pack("<II", DICTIONARY_FRAME, len(shared.value)) + shared.value
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared.value))
        yield pa.record_batch([pa.array([head], pa.binary())], names=["bytes"])
        for batch in batches:
            frames = [press.compress(record(*(x.as_py() for x in row), date)) for row in zip(*batch.columns)]
            yield pa.record_batch([pa.array(frames, pa.binary())], names=["bytes"])

    write_bytes(rows.mapInArrow(run, "bytes binary"), "bytes", folder, EMPTY_FRAME)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in one archive file."""
    magic, size = struct.unpack("<II", content[:8])
    if magic != DICTIONARY_FRAME:
        raise ValueError("the file does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(content[8 + size :], read_across_frames=True) as stream:
        held = b""
        while True:
            while b"\r\n\r\n" not in held:
                more = stream.read(1 << 16)
                if not more:
                    return
                held += more
            head, _, held = held.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            parts, missing = [held], int(fields["Content-Length"]) + 4 - len(held)
            while missing > 0:
                more = stream.read(max(missing, 1 << 16))
                if not more:
                    raise ValueError("the last record is cut off")
                parts.append(more)
                missing -= len(more)
            held = b"".join(parts)
            end = int(fields["Content-Length"])
            yield fields, held[:end]
            held = held[end + 4 :]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload`` of every
    record written by :func:`write_archives`; a revisit's ``payload`` is NULL, its size and
    digest are those of the full payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    whole = fields["WARC-Type"] == "response"
                    if whole and (len(payload) != length or fields["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}"):
                        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
                    rows.append({
                        "page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": length,
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
                        "refers_to": page_of(fields.get("WARC-Refers-To")), "payload": payload if whole else None,
                    })
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    kinds = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])
    out = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
    return read_bytes(spark, folder).mapInArrow(run, out)
