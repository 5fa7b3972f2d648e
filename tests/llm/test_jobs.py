"""The corpus jobs' columns, types and values, from plain Python over small made-up tables."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from quern.llm import jobs
from quern.llm.mixing import targets
from tests.llm.rows import documents, frame, prose
from tests.llm.test_decontamination import plain_overlap
from tests.llm.test_personal import plain_spans, texts
from tests.llm.test_quality import labelled, plain_counts
from tests.llm.test_repeats import plain_cut
from tests.llm.test_simhash import components, plain_fingerprint
from tests.llm.test_warc import SCHEMA, pages

VOCABULARIES = Path(os.environ.get("TOKENIZER_DIR", "missing"))
needs_files = pytest.mark.skipif(not VOCABULARIES.exists(), reason="needs the tokenizer files")
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs():
    """Awkward documents with ids of their own, some holding contacts and passages of the benchmark."""
    import random

    rng = random.Random(4)
    rows = [(i, *r[1:]) for i, r in enumerate(documents())]
    rows += [(200 + i, t, "en", f"s{i % 3}", 1) for i, t in enumerate(texts()[:40])]
    rows += [(300 + i, f"{prose(rng, 30)} {item} {prose(rng, 30)}", "en", "s1", 1) for i, (_, item) in enumerate(benchmark())]
    return rows


def benchmark():
    import random

    rng = random.Random(11)
    return [(f"q{i}", prose(rng, 25)) for i in range(5)] + [("short", "only three words")]


@pytest.fixture(scope="module")
def base_dir(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    frame(spark, docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark(), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labelled()[1], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(pages(), SCHEMA).write.parquet(f"{folder}/pages.parquet")
    return folder


def columns(df):
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def rows_of(df, *names):
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=repr)


def test_quality_verdicts(spark, base_dir, docs):
    got = jobs.quality_verdicts(spark, base_dir)
    assert columns(got) == "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, rule int"
    want = [(d, *(c := plain_counts(t)), c[0] < 50 or 100 * c[4] > 50 * c[0]) for d, t, *_ in docs]
    assert rows_of(got, *got.columns[:7]) == sorted(want, key=repr)
    assert got.filter("base_failed AND kept").count() == 0


def test_personal_data(spark, base_dir, docs):
    got = jobs.personal_data(spark, base_dir)
    assert columns(got) == "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    want = []
    for d, text, *_ in docs:
        spans = plain_spans(text)
        count = Counter(k for k, _, _ in spans)
        want.append((d, *[count[k] for k in ("email", "ip", "card", "phone")], sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans))))
    assert rows_of(got, *got.columns[:6]) == sorted(want, key=repr)


def test_repeated_passages(spark, base_dir, docs):
    got = jobs.repeated_passages(spark, base_dir)
    assert columns(got) == "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert rows_of(got, *got.columns) == sorted([(*w[:4], sha(w[4])) for w in plain_cut(docs)], key=repr)


def test_document_shards(spark, base_dir, docs):
    got = jobs.document_shards(spark, base_dir)
    assert columns(got) == "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    body = {d: (t or "").encode() for d, t, *_ in docs}
    assert rows_of(got, "doc_id", "size", "text_crc32", "law") == sorted([(d, len(b) + 16, zlib.crc32(b), "rows") for d, b in body.items()], key=repr)
    slots = {s: sorted(r["slot"] for r in got.collect() if r["shard"] == s) for s in range(40)}
    assert all(s == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} <= {len(docs) // 40, len(docs) // 40 + 1}


def test_licence_scan(spark, base_dir, docs):
    got = jobs.licence_scan(spark, base_dir)
    assert columns(got) == "doc_id bigint, licences array<struct<licence:string,score:double>>" and got.count() == len(docs)


def test_benchmark_hits(spark, base_dir, docs):
    got = jobs.benchmark_hits(spark, base_dir)
    assert columns(got) == "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    want = [(d, n, hit, len(items), sha(",".join(items)), hit > 0) for d, t, *_ in docs for n, hit, items in [plain_overlap(t, benchmark())]]
    assert rows_of(got, *got.columns) == sorted(want, key=repr) and sum(w[5] for w in want) >= 6


def test_source_mix(spark, base_dir, docs):
    got = jobs.source_mix(spark, base_dir)
    assert columns(got) == "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, shards string"
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in docs}
    sources = Counter()
    for d, _, _, source, _ in docs:
        sources[source] += size[d]
    wanted = targets(dict(sources))
    assert rows_of(got, "doc_id", "size", "source_size", "target") == sorted([(r[0], size[r[0]], sources[r[3]], wanted[r[3]]) for r in docs], key=repr)
    assert all(r["taken"] == r["size"] * len(r["shards"].split(",") if r["shards"] else []) <= 3 * r["size"] for r in got.collect())


@needs_files
def test_token_files(spark, base_dir, docs):
    from tokenizers import Tokenizer

    tokenizer, want, start = Tokenizer.from_file(str(VOCABULARIES / "word_bpe_49k.json")), [], 0
    for d, text, *_ in sorted(docs, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((d, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    got = jobs.token_files(spark, base_dir)
    assert columns(got) == "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" and rows_of(got, *got.columns) == sorted(want, key=repr)


def test_page_archives(spark, base_dir):
    got = jobs.page_archives(spark, base_dir)
    assert columns(got) == "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    body = [(p, (html or "").encode()) for p, _, html in pages()]
    want = [(p, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode()) for p, b in body]
    assert rows_of(got, *got.columns[:3]) == sorted(want, key=repr)
    largest = {b: max((q for q, c in body if c == b and q is not None), default=None) for _, b in body}
    by_digest = {w[2]: largest[b] for w, (_, b) in zip(want, body)}
    assert all(r["refers_to"] == by_digest[r["payload_digest"]] for r in got.collect() if r["record_type"] == "revisit")


def test_near_duplicate_groups(spark, base_dir, docs):
    got = jobs.near_duplicate_groups(spark, base_dir)
    prints = {d: plain_fingerprint(t) for d, t, *_ in docs}
    group = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert columns(got) == "doc_id bigint, fingerprint string, component_id bigint"
    assert rows_of(got, *got.columns) == sorted([(d, f"{p:016x}", group[d]) for d, p in prints.items()], key=repr)


@needs_files
def test_byte_pair_ids(spark, base_dir, docs):
    from tests.llm.test_byte_pairs import library

    encode, got = library().encode_ordinary, jobs.byte_pair_ids(spark, base_dir)
    want = [(d, len(ids := encode(t or "")), sha(np.array(ids, dtype="<u4").tobytes()), sha(t or "")) for d, t, *_ in docs]
    assert columns(got) == "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" and rows_of(got, *got.columns) == sorted(want, key=repr)


def test_source_divergence(spark, base_dir, docs):
    from tests.llm.test_divergence import plain_divergence

    got = jobs.source_divergence(spark, base_dir)
    assert columns(got) == "lang string, source string, part string, item string, value bigint, rank int"
    assert rows_of(got, *got.columns) == sorted(plain_divergence([r[1:4] for r in docs], 30, 50), key=repr)
