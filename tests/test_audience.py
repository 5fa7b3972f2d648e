import datetime as dt
from pathlib import Path

import pytest

from quern.plans import audience, corpus
from quern.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (audience.clicks_by_country_report, audience.COUNTRY_REPORT_SQL),
        (audience.product_revenue_per_click, audience.REVENUE_PER_CLICK_SQL),
        (audience.related_products, audience.RELATED_PRODUCTS_SQL),
        (audience.search_to_click_attribution, audience.ATTRIBUTION_SQL),
        (audience.suspicious_ad_clickers, audience.SUSPICIOUS_SQL),
        (audience.user_retention_by_first_day, audience.RETENTION_SQL),
        (corpus.file_keywords, corpus.KEYWORDS_SQL),
    ],
)
def test_reports_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_related_products_of_split_users(spark, odd_dir):
    """Every user counts as very active, so each one's products are dealt over several tasks."""
    assert_same_rows(audience.related_products(spark, odd_dir, share=2), audience.RELATED_PRODUCTS_SQL, odd_dir)


def test_daily_clicks_from_overlapping_deliveries(spark, odd_dir, tmp_path):
    log = read_table(spark, odd_dir, "product_click_log")
    folder = str(tmp_path / "daily")
    for part in ("msg_id % 3 = 0", "msg_id % 3 < 2", "msg_id % 3 > 0", "msg_id % 3 = 0", "false"):
        audience.update_daily_clicks(log.filter(part), folder)
    assert_same_rows(audience.read_daily_clicks(spark, folder), audience.DAILY_CLICKS_SQL, odd_dir)


def clicks(spark, *rows):
    return spark.createDataFrame([(i, dt.datetime(2026, 3, day, 12), line) for i, day, line in rows], "msg_id long, event_ts timestamp, line string")


def test_daily_clicks_rewrites_touched_days_only(spark, tmp_path):
    """Made-up clicks on two days, then a late one for the first day."""
    folder = tmp_path / "daily"
    audience.update_daily_clicks(clicks(spark, (1, 1, "u a x"), (2, 2, "u a x")), str(folder))
    files = lambda day: {p.name for p in Path(folder / "summary" / f"day=2026-03-0{day}").glob("part-*")}
    first, second = files(1), files(2)
    audience.update_daily_clicks(clicks(spark, (3, 1, "v a x"), (1, 1, "u a x")), str(folder))
    assert files(1) != first and files(2) == second
    got = sorted((r["day"].day, r["clicks"], r["users"]) for r in audience.read_daily_clicks(spark, str(folder)).collect())
    assert got == [(1, 2, 2), (2, 1, 1)]


def test_daily_clicks_recover_from_a_failed_update(spark, tmp_path):
    """Clicks were stored but the summary was not: running the delivery again completes it."""
    folder, delivery = str(tmp_path / "daily"), clicks(spark, (1, 1, "u a x"))
    delivery.selectExpr("msg_id", "'u' AS user", "'x' AS category", "date'2026-03-01' AS day").write.partitionBy("day").parquet(f"{folder}/clicks")
    audience.update_daily_clicks(delivery, folder)
    assert [(r["clicks"], r["users"]) for r in audience.read_daily_clicks(spark, folder).collect()] == [(1, 1)]


def test_country_report_of_an_empty_log(spark, tmp_path):
    clicks(spark).write.parquet(str(tmp_path / "product_click_log.parquet"))
    spark.createDataFrame([], "user_id long, name string, country string, updated_at timestamp").write.parquet(str(tmp_path / "user_profiles.parquet"))
    assert [tuple(r) for r in audience.clicks_by_country_report(spark, str(tmp_path)).collect()] == [("total", None, None, 0, 0)]
