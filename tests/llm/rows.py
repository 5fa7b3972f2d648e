"""Small invented documents with awkward rows: NULLs, empty and long texts, repeats."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, words: int) -> str:
    parts = ["ba", "lo", "mi", "tu", "sher", "an", "on"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(n)]
    texts[3], texts[7] = texts[2], texts[2]
    texts[9] = texts[8] + " once"
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    odd = [None, "", " \n\t ", "word", prose(rng, 9000), "é ü\n\né ü\nx", texts[2]]
    rows += [(n + i, t, None, None, None) for i, t in enumerate(odd)]
    return rows + [rows[4], rows[4], (None, texts[5], "en", "s1", 1), (None, None, None, None, None)]


def frame(spark: SparkSession, rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema)
