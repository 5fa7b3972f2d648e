"""Revenue per category over Hive default-format product rows: rankings and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.records import revenue_records
from quern.operators.ranking import number_rows, top_n_per_group
from quern.session import run_dir
from quern.sources.catalog import create_table_if_absent, load_hive_text, recreate_table, save_as_table
from quern.sources.tables import read_table

REVENUE_ROWS_SQL = """
SELECT line_no,
       CASE WHEN f[1] IS NULL OR f[1] = '\\N' THEN NULL ELSE f[1] END AS product,
       CASE WHEN f[2] IS NULL OR f[2] = '\\N' THEN NULL ELSE f[2] END AS category,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS revenue
FROM (SELECT line_no, string_split(line, chr(1)) AS f FROM revenue_file)
"""
REVENUE_RANK_SQL = f"""
SELECT line_no, product, category, revenue,
       CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST, line_no) AS INTEGER) AS rn
FROM ({REVENUE_ROWS_SQL})
"""
TOP3_REVENUE_SQL = f"SELECT product, category, revenue FROM ({REVENUE_RANK_SQL}) WHERE rn <= 3"
LOADED_REVENUE_SQL = f"SELECT product, category, revenue FROM ({REVENUE_ROWS_SQL})"

REVENUE_COLUMNS = "product STRING, category STRING, revenue BIGINT"


def revenue_order():
    """Revenue descending (NULL last), product ascending (NULL last), then line number."""
    return [F.col("revenue").desc_nulls_last(), F.col("product").asc_nulls_last(), F.col("line_no").asc()]


def revenue_rank_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row numbered within its category (NULL category is one group) by revenue
    descending, product, line number.  A category holding most rows is still numbered
    by many tasks (see :func:`number_rows`)."""
    rows = revenue_records(read_table(spark, base_dir, "revenue_file"))
    numbered = number_rows(rows, revenue_order(), by=["category"], name="rn", dtype="int")
    return numbered.select("line_no", "product", "category", "revenue", "rn")


def load_revenue_table(spark: SparkSession, text_path: str, table: str = "sales") -> DataFrame:
    """Create the typed revenue table if absent and append a Hive text file to it."""
    create_table_if_absent(spark, table, REVENUE_COLUMNS, run_dir(spark, f"table_{table}"))
    load_hive_text(spark, table, text_path)
    return spark.table(table)


def top3_revenue_per_category(
    spark: SparkSession, text_path: str, table: str = "sales", result_table: str = "top3_sales", n: int = 3
) -> DataFrame:
    """Recreate the typed sales table, load the text file into it, keep the ``n``
    highest-revenue rows per category (revenue descending, NULL last, then product) and
    save them as ``result_table``, replacing any old one.

    Rows that tie on revenue and product within a category are identical in every
    output column, so no further tie-break is needed for a repeatable result."""
    recreate_table(spark, table, REVENUE_COLUMNS, run_dir(spark, f"table_{table}"))
    load_hive_text(spark, table, text_path)
    order = [F.col("revenue").desc_nulls_last(), F.col("product").asc_nulls_last()]
    top = top_n_per_group(spark.table(table), ["category"], order, n, rank_col=None)
    save_as_table(top.select("product", "category", "revenue"), result_table, run_dir(spark, f"table_{result_table}"))
    return spark.table(result_table)


SUMMARY_COLUMNS = "category string, n bigint, sketch binary"


def add_revenue_summaries(lines: DataFrame, folder: str, k: int = 1000) -> None:
    """Add one summary per category of revenue ``lines`` to ``folder``: the number of revenues and a
    KLL sketch of them.

    A sketch takes a few kilobytes whatever it stands for.  With ``k`` of 1000, the rank of a quantile
    read from it is off by less than half a percent, also after merging.  Sketches are merged
    within tasks first, so a category of any size is no burden.  Each delivery of lines may be
    added once."""
    revenues = revenue_records(lines).filter("revenue IS NOT NULL")
    summaries = revenues.groupBy("category").agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("revenue", F.lit(k)).alias("sketch"))
    summaries.write.mode("append").parquet(folder)


def read_revenue_quantiles(spark: SparkSession, folder: str, shares: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """``level, category, q, n, revenue``: quantiles of each category and of all revenue, from the
    summaries alone."""
    stored = spark.read.schema(SUMMARY_COLUMNS).parquet(folder)
    merged = [F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch")]
    each = stored.groupBy("category").agg(*merged).select(F.lit("category").alias("level"), "*")
    total = stored.agg(*merged).filter("n > 0").select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("category"), "*")
    asked = [F.struct(F.lit(q).alias("q"), "n", F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias("revenue")) for q in shares]
    return each.union(total).select("level", "category", F.inline(F.array(*asked)))


def revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue quantiles per category and in total, read from stored summaries."""
    folder = run_dir(spark, "revenue_summaries")
    add_revenue_summaries(read_table(spark, base_dir, "revenue_file"), folder)
    return read_revenue_quantiles(spark, folder)
