"""Corpus jobs over the tables of a base folder, each ``(spark, base_dir) -> DataFrame``.

They run the operations of this package over whole tables and report, per document or
page, what was found or decided, with digests of long results.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.llm import byte_pairs, clusters, decontamination, divergence, licences, mixing, personal, quality, repeats, sharding, simhash, tokens, warc
from quern.llm.storage import stored
from quern.session import run_dir
from quern.sources.tables import read_table

SHARDS = 40


def _text_bytes(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, whether the base rules reject it, the learned rule
    that does (0: none), and whether it is kept."""
    rated = quality.judged(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "labels"))
    return rated.select("doc_id", "_stats.counts.*", "_quality.base_failed", "_quality.kept", "_quality.rule")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its e-mail and IP addresses, card and phone numbers by format rules, a
    digest of those spans, and all spans found, as ``kind:start:end``."""
    found = personal.personal_spans(read_table(spark, base_dir, "documents"))
    spans, base = F.col("spans"), F.filter("spans", lambda s: s["base"])
    said = lambda which: F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(said(base).cast("binary"), 256).alias("base_sha256"), said(spans).alias("spans"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: bytes cut because a document with a smaller id has the same 50 bytes, the
    number of cuts, and a digest of what is left."""
    cut = repeats.without_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the licences whose notices it holds, with similarities."""
    return licences.licence_notices(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard and slot after a reproducible shuffle into 40 shards whose
    row counts differ by one at most; ``size`` is the text's bytes plus 16.

    A further shard would move most rows, so ``grown_shard`` is NULL."""
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(_text_bytes()) + 16).cast("bigint").alias("size"), F.crc32(_text_bytes()).alias("text_crc32")
    )
    placed = sharding.shard_rows(stored(rows, "shards"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint (three-word shingles) and the smallest id it is
    linked to by steps of three differing bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many of its words lie in a ten-word window of a benchmark item, and
    how many items that concerns."""
    docs, benchmark = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    found = decontamination.benchmark_overlap(docs, benchmark, ["doc_id"], window=10)
    hit = F.aggregate("_overlap.spans", F.lit(0).cast("bigint"), lambda n, x: n + x["e"] - x["s"])
    return found.select(
        "doc_id",
        F.col("_overlap.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("_overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("_overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("_overlap.spans") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes of every document, beside its
    source's size and target, and the output shard of each time it is taken (three at most)."""
    mixed = mixing.mix(read_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    taken = F.col("_mix.size") * F.size("_mix.copies")
    return mixed.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target", taken.cast("bigint").alias("taken"), F.array_join("_mix.copies", ",").alias("shards"))


def token_files(spark: SparkSession, base_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents' token ids, each ending in ``end_id``, and report from the files where
    each document starts, its number of ids and their checksum.

    ``tokenizer`` is a tokenizer file; default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_dir(spark, "token-files")
    tokens.write_token_files(read_table(spark, base_dir, "documents"), folder, Path(path).read_text(encoding="utf-8"), end_id)
    return tokens.read_token_files(spark, folder)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list the records found in the archives."""
    folder = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def byte_pair_ids(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents at byte level, decode the ids again, and report each document's number
    of ids with digests of its ids and of the decoded bytes.

    ``ranks`` is a rank file; default ``byte_bpe_multi_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    content = Path(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).read_bytes()
    encoded = byte_pairs.with_ids(read_table(spark, base_dir, "documents").select("doc_id", "text"), content, decoded="decoded")
    n = (F.octet_length("ids") / 4).cast("bigint")
    return encoded.select("doc_id", n.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, base_dir: str, k: int = 40, rounds: int = 5, size: int = 64) -> DataFrame:
    """Cluster all embeddings, their components taken as whole 256ths, around ``k`` centroids.

    Per vector: its cluster, the squared distance to the centroid, those distances summed over
    the cluster and over all vectors, and a digest of the centroid."""
    vectors = clusters.whole_vectors(read_table(spark, base_dir, "embeddings"), size, 256)
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("id"), "vector")
    found, centroids = clusters.k_means(vectors, clusters.first_by_hash(vectors, k, 2, "id"), rounds)
    digests = [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids)]
    per_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row for each centroid
    per_cluster = per_cluster.select("*", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"))
    per_cluster = per_cluster.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    joined = found.join(F.broadcast(per_cluster), "cluster")
    return joined.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each source of a language, how far it is from every other one by the terms used, and
    the 50 terms that mark it."""
    return divergence.ranked_divergence(read_table(spark, base_dir, "documents"))
