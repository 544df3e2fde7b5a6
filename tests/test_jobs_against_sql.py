"""Every job that has reference SQL returns the same rows as DuckDB on the odd tables."""

import os

import pytest

from helpers import duck_over, same_rows
from paddock.plans import jobs
from paddock.plans.sql_statements import oracle_queries

JOBS = {
    "bronze_ingest": jobs.bronze_ingest,
    "silver_clean": jobs.silver_clean,
    "gold_master_table": jobs.gold_master_table,
    "gold_master_csv": jobs.gold_master_csv,
    "full_refresh": jobs.full_refresh,
    "streaming_gold_master": jobs.streaming_gold_master,
    "csv_sink": jobs.csv_sink_roundtrip,
    "parquet_sink": jobs.parquet_sink_roundtrip,
    "streaming_results_ingest": jobs.streaming_results_ingest,
    "parquet_scan": jobs.parquet_scan_qualifying,
    "join_qualifying": jobs.join_qualifying,
    "join_circuits": jobs.join_circuits,
    "join_driver_standings": jobs.join_driver_standings,
    "join_constructor_standings": jobs.join_constructor_standings,
    "join_career": jobs.join_career,
    "join_match_report": jobs.join_match_report,
    "row_count_check": jobs.row_count_check,
    "table_shapes": jobs.table_shapes,
    "schema_profile": jobs.schema_profile,
    "duplicate_count": jobs.duplicate_count,
    "missing_report": jobs.missing_report,
    "key_cardinality": jobs.key_cardinality,
    "key_multiplicity": jobs.key_multiplicity,
    "range_check": jobs.range_check,
    "describe_numeric": jobs.describe_numeric,
    "categorical_cardinality": jobs.categorical_cardinality,
    "column_profile": jobs.column_profile,
    "input_key_check": jobs.input_key_check,
    "target_correlation": jobs.target_correlation,
    "position_correlation": jobs.position_correlation,
    "driver_summary": jobs.driver_summary,
    "streaming_driver_summary": jobs.streaming_driver_summary,
    "constructor_summary": jobs.constructor_summary,
    "circuit_summary": jobs.circuit_summary,
    "class_counts": jobs.class_counts,
    "class_percentages": jobs.class_percentages,
    "streaming_class_counts": jobs.streaming_class_counts,
    "driver_season_consistency": jobs.driver_season_consistency,
    "qualifying_vs_finish": jobs.qualifying_vs_finish,
    "driver_win_rate": jobs.driver_win_rate,
    "driver_dnf_ratio": jobs.driver_dnf_ratio,
    "fill_sentinel": jobs.fill_sentinel,
    "fill_zero": jobs.fill_zero,
    "alias_key": jobs.alias_key,
    "drop_null_rows": jobs.drop_null_rows,
    "podium_flag": jobs.podium_flag,
    "position_delta": jobs.position_delta,
    "select_by_type": jobs.select_by_type,
    "split_features_label": jobs.split_features_label,
    "sort_by_metric": jobs.sort_by_metric,
    "preview_rows": jobs.preview_rows,
}

SQL = oracle_queries()


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck(odd):
    return duck_over(odd)


def test_every_job_with_sql_is_listed():
    missing = set(SQL) - set(JOBS) - {"layer_table_read", "standardize_columns"}
    assert not missing


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_statements(spark, odd, duck, name):
    ok, why = same_rows(JOBS[name](spark, odd), duck, SQL[name])
    assert ok, why
