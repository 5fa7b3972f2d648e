"""Run one job over a folder of raw tables and save its result.

    python -m quern JOB BASE_DIR OUT_DIR [--format parquet|json|csv]
    python -m quern --list

BASE_DIR holds the raw tables as ``<name>.parquet``.  Use ``spark-submit -m quern``
or set the master through the usual Spark settings.
"""

from __future__ import annotations

import argparse
import sys

from quern.plans import activity, audience, class_scores, corpus, custom_logic, logs, numbers, pairs, products, profiles, revenue, scores, students
from quern.streaming import jobs as stream_jobs

JOBS = {
    "sorted_word_count": corpus.sorted_word_count,
    "word_count": corpus.word_count_table,
    "line_frequency": corpus.line_frequency,
    "total_characters": corpus.total_characters,
    "line_char_lengths": corpus.line_char_lengths,
    "tokenize_lines": corpus.tokenize_lines,
    "cached_line_count": corpus.cached_line_count,
    "file_keywords": corpus.file_keywords,
    "parse_number_lines": numbers.parse_number_lines,
    "sum_numbers": numbers.sum_numbers,
    "double_numbers": numbers.double_numbers,
    "even_numbers": numbers.even_numbers,
    "triple_numbers_broadcast": numbers.triple_numbers_broadcast,
    "sum_numbers_accumulated": numbers.sum_numbers_accumulated,
    "write_numbers_text": numbers.write_numbers_text,
    "top_numbers": numbers.top_numbers,
    "merge_schema_files": numbers.merge_schema_files,
    "secondary_sort": pairs.secondary_sort,
    "class_score_totals": class_scores.class_score_totals,
    "class_score_lists": class_scores.class_score_lists,
    "scores_sorted_desc": class_scores.scores_sorted_desc,
    "class_top3_scores": class_scores.class_top3_scores,
    "revenue_rank_in_category": revenue.revenue_rank_in_category,
    "revenue_quantiles": revenue.revenue_quantiles,
    "parse_students_csv": students.parse_students_csv,
    "minors_from_students": students.minors_from_students,
    "students_as_records": students.minor_student_records,
    "student_age_plus_one": students.student_age_plus_one,
    "students_per_age": students.students_per_age,
    "sql_over_view": students.sql_over_view,
    "first_lines_by_order": students.first_lines_by_order,
    "students_in_name_list": students.students_in_name_list,
    "students_with_scores": students.students_with_scores,
    "students_with_optional_scores": students.students_with_optional_scores,
    "save_as_table_roundtrip": students.save_as_table_roundtrip,
    "similar_names": students.similar_names,
    "parse_json_strings": scores.parse_json_strings,
    "score_json_schema": scores.score_json_schema,
    "append_save_mode": scores.append_save_mode,
    "user_name_labels": profiles.user_name_labels,
    "save_name_color_parquet": profiles.save_name_color_parquet,
    "partitioned_profiles_discovery": profiles.partitioned_profiles_discovery,
    "billable_ad_clicks_per_user": logs.billable_ad_clicks_per_user,
    "daily_top3_products": logs.daily_top3_products,
    "approx_hot_terms_per_day": logs.approx_hot_terms_per_day,
    "approx_distinct_searchers_per_day": logs.approx_distinct_searchers_per_day,
    "late_arrivals_per_day": logs.late_arrivals_per_day,
    "search_terms_per_day": logs.search_terms_per_day,
    "search_suggestions": logs.search_suggestions,
    "ad_clicks_by_reported_day": logs.ad_clicks_by_reported_day,
    "blocked_clicks_per_day": logs.blocked_clicks_per_day,
    "profile_at_click": profiles.profile_at_click,
    "peak_concurrent_sessions": activity.peak_concurrent_sessions,
    "search_click_paths": activity.search_click_paths,
    "product_importance": products.product_importance,
    "frequent_product_sets": products.frequent_product_sets,
    "clicks_by_country_report": audience.clicks_by_country_report,
    "product_revenue_per_click": audience.product_revenue_per_click,
    "related_products": audience.related_products,
    "search_to_click_attribution": audience.search_to_click_attribution,
    "suspicious_ad_clickers": audience.suspicious_ad_clickers,
    "user_retention_by_first_day": audience.user_retention_by_first_day,
    "udf_scalar_apply": custom_logic.udf_scalar_apply,
    "udtf_flat_map": custom_logic.udtf_flat_map,
    "udaf_reduce": custom_logic.udaf_reduce,
    "foreach_side_effect": custom_logic.foreach_side_effect,
    "stream_parse_product_clicks": stream_jobs.stream_parse_product_clicks,
    "stream_ad_blacklist_filter": stream_jobs.stream_ad_blacklist_filter,
    "stream_user_last_search": stream_jobs.stream_user_last_search,
    "stream_batch_transform": stream_jobs.stream_batch_transform,
    "stream_keyed_state": stream_jobs.stream_keyed_state,
}


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="quern", description="Run a quern job and save its result.")
    ap.add_argument("job", nargs="?")
    ap.add_argument("base_dir", nargs="?")
    ap.add_argument("out_dir", nargs="?")
    ap.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ap.add_argument("--list", action="store_true", help="list the jobs")
    args = ap.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.base_dir and args.out_dir) or args.job not in JOBS:
        ap.print_usage(sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quern-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.base_dir).write.format(args.format).mode("errorifexists").save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
