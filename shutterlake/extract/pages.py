"""Extract post records, embedded images and links from the fetch log.

:func:`parse_fetches` parses each page once; downstream steps are DataFrame transformations of its output.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import Flag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    posexplode,
    size,
    when,
)

from shutterlake.extract.markup import TEXT, HtmlScanner, Selector
from shutterlake.extract.profile import DEFAULT_PROFILE, SiteProfile
from shutterlake.functions.dates import parse_post_date
from shutterlake.functions.urls import add_default_scheme, is_photo_source, repair_url
from shutterlake.operators.payloads import parse_payloads
from shutterlake.sources import schemas

# Reasons a fetch is not a valid post, ordered from the least to the most complete page.
MISSING_PAGE = "missing_page"
NO_BODY = "no_body"
MISSING_TITLE = "missing_title"


class PagePart(Flag):
    """The parts to extract from each page. Selecting fewer parts makes parsing cheaper."""

    RECORD = auto()
    IMAGES = auto()
    LINKS = auto()
    LISTING = auto()


def select_values(
    pages: DataFrame, selectors: Mapping[str, Selector], body: Selector
) -> DataFrame:
    """Replace ``html`` with one array column per selector. The arrays are null if the fetch failed."""
    schema = schemas.columns(**dict.fromkeys(selectors, schemas.STRING_ARRAY))
    pages = pages.select("fetch_id", "url", "fetched_at", "html")
    return parse_payloads(
        pages, "html", HtmlScanner(list(selectors.values()), body), schema
    )


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches by ``fetch_id``. Apply this after parsing to avoid shuffling HTML."""
    return fetches.dropDuplicates(["fetch_id"])


def parse_fetches(
    pages: DataFrame, parts: PagePart, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Parse each logged fetch into ``fetch_id``, ``url``, ``fetched_at``, ``problem`` and the requested parts.

    ``problem`` is null for a valid post and otherwise gives the reason the page is not one. Each part adds columns:

    * ``RECORD``: ``title``, ``tags``, and the published and modified timestamps with their raw strings;
    * ``IMAGES``: ``sources``, the ``src`` of every image in the body;
    * ``LINKS``: ``links``, the distinct targets of the links in the body;
    * ``LISTING``: ``listed``, the ``href`` and ``link_text`` of every post listed on an archive page.
    """
    selectors = {"bodies": profile.body, "titles": profile.title}
    problem = (
        when(isnull("bodies"), MISSING_PAGE)
        .when(size("bodies") == 0, NO_BODY)
        .when(size("titles") == 0, MISSING_TITLE)
    )
    output_columns = {"problem": problem}
    if PagePart.RECORD in parts:
        selectors.update(
            tags=profile.tag,
            published=profile.published,
            created=profile.created,
            modified=profile.modified,
        )
        output_columns.update(_post_record_columns(profile))
    if PagePart.IMAGES in parts:
        selectors.update(sources=profile.image)
        output_columns.update(sources=col("sources"))
    if PagePart.LINKS in parts:
        selectors.update(links=profile.link)
        output_columns.update(links=array_distinct(array_compact("links")))
    if PagePart.LISTING in parts:
        selectors.update(
            href=profile.archive_link,
            link_text=profile.archive_link._replace(take=TEXT),
        )
        output_columns.update(listed=arrays_zip("href", "link_text"))
    parsed_pages = select_values(pages, selectors, profile.body)
    return parsed_pages.withColumns(output_columns).select(
        "fetch_id", "url", "fetched_at", *output_columns
    )


def _post_record_columns(profile: SiteProfile) -> dict[str, Column]:
    # Fall back to the creation time only if the publication time is missing, not if it is empty or unparseable.
    published = coalesce(get("published", 0), get("created", 0))
    modified = get("modified", 0)
    return {
        "title": get("titles", 0),
        "published_text": published,
        "modified_text": modified,
        "date_published": parse_post_date(published, profile.months),
        "date_modified": parse_post_date(modified, profile.months),
        "tags": col("tags"),
    }


def filter_post_versions(fetches: DataFrame) -> DataFrame:
    """Return the fetches that are valid posts. Each row is one version of the post at its ``url``."""
    return fetches.filter(isnull("problem")).drop("problem")


def get_page_outcomes(fetches: DataFrame, target_urls: DataFrame) -> DataFrame:
    """Return each of the distinct ``target_urls`` with the ``problem`` of its most complete fetch (null for a post)."""
    flags_by_url = fetches.groupBy("url").agg(
        bool_or(isnull("problem")).alias("some_post"),
        bool_or(col("problem") == MISSING_TITLE).alias("some_body"),
        bool_or(col("problem") == NO_BODY).alias("some_page"),
    )
    problem = (
        when(col("some_post"), None)
        .when(col("some_body"), MISSING_TITLE)
        .when(col("some_page"), NO_BODY)
        .otherwise(MISSING_PAGE)
    )
    return target_urls.join(flags_by_url, "url", "left").select(
        "url", problem.alias("problem")
    )


def extract_post_images(
    fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per photo per post version, with ``src``, ``image_url`` and ``position`` among the body images."""
    sources = filter_post_versions(fetches).select(
        "fetch_id",
        "fetched_at",
        col("url").alias("post_url"),
        posexplode("sources").alias("index", "src"),
    )
    src = col("src")
    return sources.filter(is_photo_source(src, profile.skipped_endings)).select(
        "fetch_id",
        (col("index") + 1).alias("position"),
        "post_url",
        "src",
        repair_url(add_default_scheme(src), profile.site).alias("image_url"),
        "fetched_at",
    )


def summarize_date_texts(
    pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return each distinct ``time`` element text with its occurrence count and parsed timestamp."""
    time_texts = deduplicate_fetches(
        select_values(pages, {"texts": Selector("time", take=TEXT)}, profile.body)
    )
    grouped = time_texts.select(explode("texts").alias("date_text")).groupBy(
        "date_text"
    )
    return grouped.agg(count("*").alias("occurrences")).withColumn(
        "parsed", parse_post_date(col("date_text"), profile.months)
    )
