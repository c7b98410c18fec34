"""HTML selectors and extraction settings for a blog platform."""

from __future__ import annotations

from dataclasses import dataclass

from shutterlake.extract.markup import TEXT, Selector
from shutterlake.functions.dates import RUSSIAN_MONTHS


@dataclass(frozen=True)
class SiteProfile:
    """All platform-specific extraction settings. Pass a different profile to parse another platform."""

    # Selectors for the post links on archive pages and the fields on post pages.
    archive_link: Selector = Selector("a", ("class", "j-day-subject-link"), take="href")
    body: Selector = Selector("div", ("id", "entrytext"))
    title: Selector = Selector("meta", ("property", "og:title"), take="content")
    tag: Selector = Selector("meta", ("property", "article:tag"), take="content")
    published: Selector = Selector("time", ("itemprop", "datePublished"), take=TEXT)
    created: Selector = Selector("time", ("itemprop", "dateCreated"), take=TEXT)
    modified: Selector = Selector("time", ("itemprop", "dateModified"), take=TEXT)
    image: Selector = Selector("img", take="src", in_body=True)
    link: Selector = Selector("a", take="href", in_body=True)

    # File extensions of icons and decorative images, which are not treated as photos.
    skipped_endings: tuple[str, ...] = (".ico", ".svg", ".gif")
    # Hostname prefix of the platform's blogs, used to repair malformed image URLs.
    site: str = "blog"
    months: tuple[str, ...] = RUSSIAN_MONTHS


DEFAULT_PROFILE = SiteProfile()
