import base64
import hashlib
import random
import struct

from quern.llm.warc import read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def pages():
    rows = [(i, f"http://site{i % 3}.example/p/{i}", f"<html><body class='x'><p>page {i * 7919}</p></body></html>" * (1 + i % 4)) for i in range(80)]
    rows += [(100 + i, "http://copy.example/", rows[5][2]) for i in range(20)]
    return rows + [
        (200, None, None), (201, "http://a.example/\r\nX: ü", ""), (202, "u", "\r\n\r\n WARC/1.1\r\n\r\n" * 9), (203, "u", "é\x00" * 90_000),
        (None, "u", rows[6][2]), (None, None, "alone"), rows[7], rows[7],
    ]


def test_archives_round_trip(spark, tmp_path):
    rows = pages()
    write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "w"))
    got = [r.asDict() for r in read_archives(spark, str(tmp_path / "w")).collect()]
    last = {}
    for page, _, html in rows:
        if page is not None:
            last[html or ""] = max(page, last.get(html or "", page))
    want = []
    for page, _, html in rows:
        whole = last.get(html or "", page) == page
        want.append((page, len((html or "").encode()), digest(html), "response" if whole else "revisit", None if whole else last[html or ""], (html or "").encode() if whole else None))
    keys = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    found = [tuple(bytes(r[k]) if k == "payload" and r[k] is not None else r[k] for k in keys) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_small_and_empty_tables(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "x")], SCHEMA), str(tmp_path / "one"))
    assert read_archives(spark, str(tmp_path / "one")).count() == 1
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_dictionary_knows_markup_far_down_in_pages(spark, tmp_path):
    rng = random.Random(3)
    foot = rng.randbytes(6000).hex()
    rows = [(i, "u", rng.randbytes(10_000).hex() + foot) for i in range(60)]
    write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "w"))
    content = next((tmp_path / "w").glob("part-*")).read_bytes()
    dictionary = content[8 : 8 + struct.unpack("<II", content[:8])[1]]
    assert any(foot[i : i + 64].encode() in dictionary for i in range(0, len(foot), 64))
