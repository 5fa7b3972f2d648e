import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from quern.llm import tokens
from quern.llm.storage import part_number
from tests.llm.rows import documents, frame

FILE = Path(os.environ.get("TOKENIZER_DIR", "missing")) / "word_bpe_49k.json"


@pytest.mark.parametrize("top", [1, 255, 256, 65536, 2**24, 2**32 - 1])
def test_ranks_survive_packing(top):
    for n in (0, 1, 3, 4, 1001):
        ranks = np.random.default_rng(n).integers(0, top, n, endpoint=True).astype(np.uint32)
        assert (tokens.unpacked(np.frombuffer(tokens.packed(ranks), np.uint8), n) == ranks).all()


@pytest.mark.skipif(not FILE.exists(), reason="needs the tokenizer files")
def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(FILE))
    odd = [
        "Don't, DON'T! we'll... 'quoted' 'sx it''s <|endoftext|> a<|endoftext|>b <|x", "ÀÉ é İstanbul ΟΔΟΣ ΣΑΣ. ß ﬁ", "a b c\x1cd\x85e",
        "12,345.67% #tag @x_y [z] (w) \x00 \U0001f600! \U0001f600\U0001f600", "the" * 5000, "well-known e.g. U.S.A. 3rd x² ½",
    ]
    rows = documents() + [(500 + i, t, None, None, None) for i, t in enumerate(odd)]
    folder = str(tmp_path / "ids")
    tokens.write_token_files(frame(spark, rows), folder, FILE.read_text(encoding="utf-8"), 2, file_bytes=20_000)
    got = sorted(tokens.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    want = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows]
    sums = [(d, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())) for d, ids in want]
    assert sorted(((r[0], r[2], r[3]) for r in got), key=repr) == sorted(sums, key=repr)
    order = [r["doc_id"] for r in got]
    assert order == sorted(order, key=lambda d: (d is not None, d))
    assert [r["start"] for r in got] == np.cumsum([0, *[r["n_tokens"] for r in got[:-1]]]).tolist()


@pytest.mark.skipif(not FILE.exists(), reason="needs the tokenizer files")
def test_empty_table(spark, tmp_path):
    tokens.write_token_files(frame(spark, []), str(tmp_path / "ids"), FILE.read_text(encoding="utf-8"), 2)
    assert tokens.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_files_are_ordered_by_number(spark):
    numbers = [100001, 7, 99999, 100000, 10001]
    paths = spark.createDataFrame([(f"file:/x/part-00001/part-{n:05d}-ab-12-c000.txt", n) for n in numbers], "path string, n int")
    assert [r["n"] for r in paths.orderBy(part_number("path")).collect()] == sorted(numbers)
