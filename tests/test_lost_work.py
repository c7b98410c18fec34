"""Tests that job results are unaffected by repeated loss of shuffle output, as happens on executor failure."""

from __future__ import annotations

import pytest

from shutterlake.cli import discover_jobs
from tests.support.compare import assert_rows_equal
from tests.support.naive import naive

pytestmark = pytest.mark.usefixtures("shuffle_output_keeps_vanishing")


@pytest.mark.parametrize("name", ["link_discovery"])
def test_crawl_job_matches_reference_despite_shuffle_loss(spark, odd_dir, name):
    assert_rows_equal(
        discover_jobs()[name](spark, odd_dir), getattr(naive(odd_dir), name)()
    )
