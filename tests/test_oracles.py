"""Queries whose result SQL can state exactly, checked against DuckDB at sf0.01."""

from __future__ import annotations

import os

import pytest

from jobsieve.operators import fetches, reviews, store_ops, suggestions
from jobsieve.plans import jobs
from jobsieve.sources import landing
from jobsieve.streaming import landing as landing_stream

from oracle_compare import duckdb_rows, normalised, spark_rows

CASES = {
    "landing_dedup": (jobs.landing_dedup, landing.LANDING_DEDUP_SQL),
    "fetch_outcome": (jobs.fetch_outcome, landing.FETCH_OUTCOME_SQL),
    "late_landings": (jobs.late_landings, fetches.LATE_LANDINGS_SQL),
    "run_completeness": (jobs.run_completeness, fetches.RUN_COMPLETENESS_SQL),
    "fetch_health_by_source": (jobs.fetch_health_by_source, fetches.FETCH_HEALTH_BY_SOURCE_SQL),
    "source_config_join": (jobs.source_config_join, jobs.SOURCE_CONFIG_JOIN_SQL),
    "title_normalize": (jobs.title_normalize, store_ops.TITLE_NORMALIZE_SQL),
    "store_key_audit": (jobs.store_key_audit, store_ops.STORE_KEY_AUDIT_SQL),
    "cross_source_duplicates": (jobs.cross_source_duplicates, store_ops.CROSS_SOURCE_DUPLICATES_SQL),
    "store_count": (jobs.store_count, store_ops.STORE_COUNT_SQL),
    "store_source_profile": (jobs.store_source_profile, store_ops.STORE_SOURCE_PROFILE_SQL),
    "publish_backlog_by_source": (jobs.publish_backlog_by_source, store_ops.PUBLISH_BACKLOG_BY_SOURCE_SQL),
    "publish_queue": (jobs.publish_queue, store_ops.PUBLISH_QUEUE_SQL),
    "publish_latency_by_source": (jobs.publish_latency_by_source, store_ops.PUBLISH_LATENCY_BY_SOURCE_SQL),
    "unknown_publish_marks": (jobs.unknown_publish_marks, store_ops.UNKNOWN_PUBLISH_MARKS_SQL),
    "store_export": (jobs.store_export, store_ops.STORE_EXPORT_SQL),
    "apply_publish_marks": (jobs.apply_publish_marks, store_ops.APPLY_PUBLISH_MARKS_SQL),
    "store_title_drift": (jobs.store_title_drift, store_ops.STORE_TITLE_DRIFT_SQL),
    "is_template": (jobs.is_template, store_ops.IS_TEMPLATE_SQL),
    "relevance_score": (jobs.relevance_score_of_store, store_ops.RELEVANCE_SCORE_SQL),
    "is_filter_chip": (jobs.is_filter_chip, store_ops.IS_FILTER_CHIP_SQL),
    "stream_landing_dedup": (jobs.stream_landing_dedup, landing_stream.STREAM_LANDING_DEDUP_SQL),
    "stream_fetch_counts_hourly": (jobs.stream_fetch_counts_hourly, landing_stream.STREAM_FETCH_COUNTS_HOURLY_SQL),
    "review_agreement": (jobs.review_agreement, reviews.REVIEW_AGREEMENT_SQL),
    "junk_phrase_suggestions": (jobs.junk_phrase_suggestions, suggestions.JUNK_PHRASE_SUGGESTIONS_SQL),
    "role_demand_by_month": (jobs.role_demand_by_month, store_ops.ROLE_DEMAND_BY_MONTH_SQL),
    "latest_review_verdict": (jobs.latest_review_verdict, reviews.LATEST_REVIEW_VERDICT_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name, folder_name):
    folder = os.path.join(data_dir, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    fn, sql = CASES[name]
    df = fn(spark, folder)
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols
    assert normalised(spark_rows(df)) == normalised(expected)
