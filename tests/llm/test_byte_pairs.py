import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quern.llm import byte_pairs
from tests.llm.rows import documents, frame

FILE = Path(os.environ.get("TOKENIZER_DIR", "missing")) / "byte_bpe_multi_50k.tiktoken"
needs_file = pytest.mark.skipif(not FILE.exists(), reason="needs the tokenizer files")


def library():
    return tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=byte_pairs.vocabulary(FILE.read_bytes()), special_tokens={})


def plain_merge(piece, ids):
    """Merge the lowest pair, found by looking at all of them."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while piece not in ids and (pairs := [(ids[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]):
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ids[piece]] if piece in ids else [ids[p] for p in parts]


def test_merges_follow_rank_then_position():
    rng = random.Random(3)
    for _ in range(60):
        tokens = {bytes([b]) for b in range(256)} | {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(12)}
        ids = {t: i for i, t in enumerate(rng.sample(sorted(tokens), len(tokens)))}
        pieces = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(9)]
        got = byte_pairs.Merger(ids)(pieces)
        assert {p: np.frombuffer(i, "<u4").tolist() for p, i in got.items()} == {p: plain_merge(p.encode(), ids) for p in pieces}


@needs_file
def test_ids_equal_the_librarys_and_decode_to_the_text(spark):
    ranks, own = FILE.read_bytes(), library()
    odd = [
        "it's  we'll\n\n 'tis DON'T x'", "a b  c \t\r\n d\x1ce\x85f", "½ ² Ⅷ 12,345 ١٢ 一二", "é \U0001f600\U0001f468‍\U0001f469 <|endoftext|>",
        "=" * 5000 + "ab" * 3000, "漢字かな交じり文" * 300, "\x00\x01", " ", "  x",
    ]
    rows = documents() + [(500 + i, t, None, None, None) for i, t in enumerate(odd)]
    docs = frame(spark, rows).withColumns({"ids": F.lit("old"), "decoded": F.lit("old"), "a.b": F.lit(1)})
    encoded = byte_pairs.with_ids(docs, ranks, decoded="same pass")
    got = byte_pairs.with_bytes(encoded.filter("ids IS NOT NULL AND `same pass` = CAST(coalesce(text, '') AS BINARY)").drop("same pass"), ranks).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == set(docs.columns)
    for r in got:
        assert np.frombuffer(r["ids"], dtype="<u4").tolist() == own.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


@needs_file
def test_empty_table(spark):
    assert byte_pairs.with_ids(frame(spark, []), FILE.read_bytes()).count() == 0
