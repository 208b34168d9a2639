"""Every job that has a plain-SQL statement of its result returns exactly that result (as a multiset)."""

from __future__ import annotations

import pytest

from mooclens.plans import connector_jobs as cj
from mooclens.plans import feature_jobs as fj
from mooclens.plans import growth_reports as gr
from mooclens.plans import report_jobs as rj
from mooclens.plans import score_jobs as sc
from mooclens.plans import sql_reports as sr
from mooclens.plans import stream_jobs as sj
from mooclens.plans import text_jobs as tj

from .conftest import as_multiset, duck_rows

CASES = {
    "category_growth_history": (gr.category_growth_history_query, gr.CATEGORY_GROWTH_HISTORY_SQL),
    "course_growth_history": (gr.course_growth_history_query, gr.COURSE_GROWTH_HISTORY_SQL),
    "new_course_growth_history": (gr.new_course_growth_history_query, gr.NEW_COURSE_GROWTH_HISTORY_SQL),
    "category_growth_on_day": (gr.category_growth_on_day_query, gr.CATEGORY_GROWTH_ON_DAY_SQL),
    "course_growth_on_day": (gr.course_growth_on_day_query, gr.COURSE_GROWTH_ON_DAY_SQL),
    "new_course_growth_on_day": (gr.new_course_growth_on_day_query, gr.NEW_COURSE_GROWTH_ON_DAY_SQL),
    "category_change_between_dates": (gr.category_change_between_dates_query,
                                      gr.CATEGORY_CHANGE_BETWEEN_DATES_SQL),
    "top_growing_courses_on_day": (gr.top_growing_courses_on_day_query, gr.TOP_GROWING_COURSES_ON_DAY_SQL),
    "business_day_totals_by_category": (gr.business_day_totals_by_category_query,
                                        gr.BUSINESS_DAY_TOTALS_BY_CATEGORY_SQL),
    "one_day_totals_by_category": (gr.one_day_totals_by_category_query, gr.ONE_DAY_TOTALS_BY_CATEGORY_SQL),
    "one_day_totals_by_course": (gr.one_day_totals_by_course_query, gr.ONE_DAY_TOTALS_BY_COURSE_SQL),
    "on_day_snapshots": (gr.on_day_snapshots_query, gr.ON_DAY_SNAPSHOTS_SQL),
    "new_courses_as_of": (gr.new_courses_as_of_query, gr.NEW_COURSES_AS_OF_SQL),
    "open_range_snapshots": (gr.open_range_snapshots_query, gr.OPEN_RANGE_SNAPSHOTS_SQL),
    "snapshot_quarantine": (gr.snapshot_quarantine_query, gr.SNAPSHOT_QUARANTINE_SQL),
    "snapshot_dedup": (gr.snapshot_dedup_query, gr.SNAPSHOT_DEDUP_SQL),
    "renamed_courses": (gr.renamed_courses_query, gr.RENAMED_COURSES_SQL),
    "daily_growth_report_run": (rj.daily_growth_report_run_query, rj.DAILY_GROWTH_REPORT_RUN_SQL),
    "growth_history_all_periods": (rj.growth_history_all_periods_query, rj.GROWTH_HISTORY_ALL_PERIODS_SQL),
    "growth_backfill_restartable": (rj.growth_backfill_restartable_query, rj.GROWTH_BACKFILL_RESTARTABLE_SQL),
    "growth_report_idempotent_rerun": (rj.growth_report_idempotent_rerun_query, rj.DAILY_GROWTH_REPORT_RUN_SQL),
    "course_daily_counter_series": (gr.course_daily_counter_series_query, gr.COURSE_DAILY_COUNTER_SERIES_SQL),
    "growth_subtotals_by_school": (gr.growth_subtotals_by_school_query, gr.GROWTH_SUBTOTALS_BY_SCHOOL_SQL),
    "as_of_course_growth": (gr.as_of_course_growth_query, gr.AS_OF_COURSE_GROWTH_SQL),
    "course_name_periods": (gr.course_name_periods_query, gr.COURSE_NAME_PERIODS_SQL),
    "course_cohort_growth": (gr.course_cohort_growth_query, gr.COURSE_COHORT_GROWTH_SQL),
    "counter_fall_repair": (gr.counter_fall_repair_query, gr.COUNTER_FALL_REPAIR_SQL),
    "growth_reports_in_sql": (sr.growth_reports_in_sql_query, sr.GROWTH_REPORTS_IN_SQL_SQL),
    "course_id_recovery": (gr.course_id_recovery_query, gr.COURSE_ID_RECOVERY_SQL),
    "student_score_report": (sc.student_score_report_query, sc.STUDENT_SCORE_REPORT_SQL),
    "zh_char_filter": (tj.zh_char_filter_query, tj.ZH_CHAR_FILTER_SQL),
    "en_char_filter": (tj.en_char_filter_query, tj.EN_CHAR_FILTER_SQL),
    "whitespace_tokens": (tj.whitespace_tokens_query, tj.WHITESPACE_TOKENS_SQL),
    "default_stop_word_removal": (tj.default_stop_word_removal_query, tj.DEFAULT_STOP_WORD_REMOVAL_SQL),
    "user_stop_word_removal": (tj.user_stop_word_removal_query, tj.USER_STOP_WORD_REMOVAL_SQL),
    "numeric_token_removal": (tj.numeric_token_removal_query, tj.NUMERIC_TOKEN_REMOVAL_SQL),
    "short_token_removal": (tj.short_token_removal_query, tj.SHORT_TOKEN_REMOVAL_SQL),
    "stop_word_list_load": (tj.stop_word_list_load_query, tj.STOP_WORD_LIST_LOAD_SQL),
    "prepared_tokens_en": (tj.prepared_tokens_en_query, tj.PREPARED_TOKENS_EN_SQL),
    "scrub_text": (tj.scrub_text_query, tj.SCRUB_TEXT_SQL),
    "page_text_scrub_update": (tj.page_text_scrub_update_query, tj.PAGE_TEXT_SCRUB_UPDATE_SQL),
    "incremental_page_cleaning": (tj.incremental_page_cleaning_query, tj.INCREMENTAL_PAGE_CLEANING_SQL),
    "page_scrub_diff": (tj.page_scrub_diff_query, tj.PAGE_SCRUB_DIFF_SQL),
    "tfidf_weights": (fj.tfidf_weights_query, fj.TFIDF_WEIGHTS_SQL),
    "top_tfidf_terms_per_page": (fj.top_tfidf_terms_per_page_query, fj.TOP_TFIDF_TERMS_PER_PAGE_SQL),
    "term_dictionary": (fj.term_dictionary_query, fj.TERM_DICTIONARY_SQL),
    "declared_schema_page_scan": (cj.declared_schema_page_scan_query, cj.DECLARED_SCHEMA_PAGE_SCAN_SQL),
    "snapshot_collection_load": (cj.snapshot_collection_load_query, cj.SNAPSHOT_COLLECTION_LOAD_SQL),
    "streaming_new_course_growth": (sj.streaming_new_course_growth_query, sj.STREAMING_NEW_COURSE_GROWTH_SQL),
    "streaming_course_day_totals": (sj.streaming_course_day_totals_query, sj.STREAMING_COURSE_DAY_TOTALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_its_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    df = query(spark, odd_dir)
    cols, expected = duck_rows(odd_dir, sql)
    assert df.columns == list(cols)
    assert as_multiset(df.collect()) == as_multiset(expected)


@pytest.mark.parametrize("name", ["category_growth_history", "course_growth_history", "daily_growth_report_run",
                                  "prepared_tokens_en", "tfidf_weights"])
def test_job_equals_its_sql_on_small_scale(spark, small_dir, name):
    query, sql = CASES[name]
    _, expected = duck_rows(small_dir, sql)
    assert as_multiset(query(spark, small_dir).collect()) == as_multiset(expected)


def test_rerun_replaces_only_its_own_date(spark, odd_dir, scratch_dir):
    snapshots = gr.snapshots_table(spark, odd_dir)
    other = as_multiset(rj.replace_daily_report(spark, snapshots, scratch_dir, "2017-06-02").collect())
    for _ in range(2):
        got = rj.replace_daily_report(spark, snapshots, scratch_dir, "2017-06-01")
    assert as_multiset(got.collect()) == as_multiset(rj.daily_report_rows(snapshots, "2017-06-01").collect())
    table = spark.read.parquet(f"{scratch_dir}/course_analysis.*_per_*_learnNum/recordDate=2017-06-02")
    assert other and table.count() == sum(other.values())
    # when no snapshots are left, the run date keeps no row
    assert rj.replace_daily_report(spark, snapshots.limit(0), scratch_dir, "2017-06-01").isEmpty()
