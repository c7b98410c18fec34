"""Tests for the yearly reports on seven posts and ten images, with hand-computed expected results."""

from __future__ import annotations

import pytest

from shutterlake.reports import yearly
from shutterlake.sources.schemas import IMAGES, POSTS
from tests.support.compare import collect_sorted_tuples, utc
from tests.support.datasets import create_df

YEARS = [2008, 2009, 2019]


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        (1, utc(2008), ["a", "a", "b", "p-news"]),
        (2, utc(2008, 12, 31, 23, 59, 59), [*"abcdef"]),
        (3, utc(2019, 6, 15, 12), [*"gghhiijjkka", None]),
        (4, utc(2007, 5, 5), ["old"]),
        (5, None, ["undated"]),
        (6, utc(2020), []),
        (7, utc(2019), None),
    ]
    return create_df(
        spark, [dict(zip(["id", "date_published", "tags"], row)) for row in rows], POSTS
    )


@pytest.fixture(scope="module")
def images(spark):
    columns = [
        "post_id",
        "width",
        "height",
        "exif_camera_model",
        "exif_date_time",
        "exif_iso",
    ]
    rows = [
        (1, 900, 600, "A", utc(2007, 12, 30), "1600"),
        (1, 600, 900, "A", None, "200"),
        (2, 900, 600, "A", utc(2007, 12, 30), "1600"),
        (2, 800, 600, "B", utc(2008, 12), "200"),
        (3, 1000, 700, "C", None, "[100, 100]"),
        (3, 900, 600, "C", None, None),
        (4, 640, 480, "B", utc(2007), "200"),
        (5, 500, 500, "A", None, None),
        (6, None, None, None, None, None),
        (7, 300, None, "D", utc(2001), "400"),
    ]
    return create_df(spark, [dict(zip(columns, row)) for row in rows], IMAGES)


def test_cameras_by_year_orders_by_first_capture(posts, images):
    assert collect_sorted_tuples(
        yearly.cameras_by_year(posts, images, YEARS, min_images=2)
    ) == [
        ("A", 3, 0, 0, 4, 2),
        ("B", 1, 0, 0, 2, 1),
        ("C", 0, 0, 2, 2, 3),
    ]


def test_iso_by_year_orders_numerically(posts, images):
    assert collect_sorted_tuples(
        yearly.iso_by_year(posts, images, YEARS, min_images=1)
    ) == [
        ("1600", 2, 0, 0, 2, 3),
        ("200", 2, 0, 0, 3, 1),
        ("400", 0, 0, 1, 1, 2),
        ("[100, 100]", 0, 0, 1, 1, 4),
    ]


def test_posts_by_year_returns_single_row_unless_input_is_empty(posts):
    assert collect_sorted_tuples(yearly.posts_by_year(posts, YEARS)) == [
        ("Posts count", 2, 0, 2)
    ]
    assert collect_sorted_tuples(yearly.posts_by_year(posts.limit(0), YEARS)) == []


def test_popular_dimensions_ignores_orientation(posts, images):
    rotated_images = images.withColumns(
        {"width": images.height, "height": images.width}
    )
    for images_df in (images, rotated_images):
        assert collect_sorted_tuples(
            yearly.popular_dimensions(posts, images_df),
            "date_published",
            "image_size",
            "count",
        ) == [
            (None, "500 x 500", 1),
            (utc(2007), "640 x 480", 1),
            (utc(2008), "900 x 600", 3),
            (utc(2019), "1000 x 700", 1),
            (utc(2020), " x ", 1),
        ]


def test_top_tags_matrix_counts_tag_only_in_years_it_is_top_ranked(posts):
    assert collect_sorted_tuples(yearly.top_tags_matrix(posts, YEARS)) == [
        ("a", 3, 0, 0),
        ("b", 2, 0, 0),
        *((tag, 1, 0, 0) for tag in "cdef"),
        *((tag, 0, 0, 2) for tag in "ghijk"),
        ("old", 0, 0, 0),
        ("undated", 0, 0, 0),
    ]


def test_top_tags_accepts_empty_exclusion_list(posts):
    assert (2008, "p-news", 1, 3) in collect_sorted_tuples(
        yearly.top_tags(posts, excluded=())
    )


def test_top_tags_grid_is_dense(posts):
    grid = collect_sorted_tuples(yearly.top_tags_grid(posts))

    assert len(grid) == 13 * 4
    assert sum(count > 0 for _, _, count, _ in grid) == 12
    assert {
        ("old", "2007", 1, 1),
        ("a", "2019", 0, None),
        ("undated", None, 0, None),
    } <= set(grid)
