import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_columns_and_fill_shards(spark):
    base = str(data_root() / "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    out = corpus_pipeline.run(spark, base)
    rows = out.select("doc_id", "shard", "slot").collect()
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert 0 < len({r["doc_id"] for r in rows}) < docs.count()
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
