"""Tests that every job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import pytest

from shutterlake.cli import discover_jobs
from shutterlake.plans.statements import list_sql_jobs, statement
from tests.support.compare import assert_rows_equal, run_sql, validate_result_schema


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_rows_equal(
        validate_result_schema(name, discover_jobs()[name](spark, data_dir)),
        run_sql(data_dir, statement(name)),
    )


@pytest.mark.parametrize(
    "name",
    """approx_distinct_files approx_file_size_quantiles approx_frequent_tags tag_communities predict_camera_model
    predict_post_year suggest_tags expected_file_size shooting_style_clusters upsert_posts append_images
    rebuild_store crawl_to_heatmaps""".split(),
)
def test_jobs_without_reference_sql_match_declared_schema(spark, empty_dir, name):
    validate_result_schema(name, discover_jobs()[name](spark, empty_dir))
