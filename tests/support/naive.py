"""Row-by-row reference implementations of the crawl jobs, in plain Python with standard library parsers.

Only the image header parser is shared with the library; it is covered by its own round-trip tests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache, cached_property
from html.parser import HTMLParser

import numpy as np

from shutterlake.extract.image_headers import describe
from shutterlake.functions.dates import RUSSIAN_MONTHS
from shutterlake.sources.schemas import EXIF_COLUMNS, IMAGE_VALUES, POST_VALUES
from tests.support import datasets

NULL_IMAGE_VALUES = dict.fromkeys(IMAGE_VALUES.names)


@dataclass
class Element:
    name: str
    attributes: dict
    in_body: bool
    text: str = ""
    closed: bool = False
    opened_inside: Counter = field(default_factory=Counter)
    text_within_parent: str | None = None


class Page(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.elements = []
        self.open = {}
        self.depth = 0
        self.has_body = False
        self.feed(html or "")
        for element in self.elements:
            if not element.closed and element.text_within_parent is not None:
                element.text = element.text_within_parent

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.depth > 0
        )
        self.elements.append(element)
        for ancestor in self.open.values():
            ancestor.opened_inside[tag] += 1
        if tag in ("a", "time", "script", "style"):
            self.open[tag] = element
        if tag == "div" and (
            self.depth
            or (element.attributes.get("id") == "entrytext" and not self.has_body)
        ):
            self.depth, self.has_body = self.depth + 1, True

    def handle_endtag(self, tag):
        if tag in self.open:
            self.open.pop(tag).closed = True
        for ancestor in self.open.values():
            ancestor.opened_inside[tag] -= 1
            if ancestor.opened_inside[tag] < 0 and ancestor.text_within_parent is None:
                ancestor.text_within_parent = ancestor.text
        if tag == "div" and self.depth:
            self.depth -= 1

    def handle_data(self, data):
        if not self.open.keys() & {"script", "style"}:
            for element in self.open.values():
                element.text += data

    def find(
        self, name: str, attribute: str | None = None, value: str | None = None
    ) -> list[Element]:
        return [
            e
            for e in self.elements
            if e.name == name and e.attributes.get(attribute) == value
        ]


def _strptime(text: str, formats: list[str]) -> datetime | None:
    for fmt in formats:
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=UTC)
        except ValueError:
            pass
    return None


def parse_capture_time(text: str | None) -> datetime | None:
    formats = [
        date_fmt + time_fmt
        for date_fmt in ("%Y-%m-%d", "%Y:%m:%d")
        for time_fmt in (" %X", "T%X", "T%XZ")
    ]
    return _strptime(text or "", [*formats, "%Y-%m-%dT%H:%MZ"])


def parse_post_date(text: str | None) -> datetime | None:
    if re.fullmatch(r"....-..-..T..:..:..Z", text or "") and " " not in text:
        return parse_capture_time(text)
    date_part, time_part, *_ = f"{text or ''},".split(",")
    day, month, year, *_ = f"{date_part}  ".split(" ")
    if month not in RUSSIAN_MONTHS or not day.isdecimal():
        return None
    normalized = (
        f"{year}/{RUSSIAN_MONTHS.index(month) + 1}/{int(day)}/{time_part.strip()}"
    )
    return _strptime(normalized, ["%Y/%m/%d/%X", "%Y/%m/%d/%H:%M"])


def repair_url(url: str) -> str:
    bad_prefix = re.match("http:/(blog|///?)", url)
    return (
        url.replace(bad_prefix[0], "http://" + bad_prefix[1].strip("/"))
        if bad_prefix
        else url
    )


def host(url: str) -> str:
    return url.partition("://")[2].partition("/")[0].lower()


def get_tag_set(post: dict) -> set[str]:
    return set(post["tags"] or []) - {None, "p-news"}


def select_columns(row: dict, columns) -> dict:
    return {name: row[name] for name in columns}


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def _parse_fetch(row: dict) -> dict:
    page = Page(row["html"])
    titles = page.find("meta", "property", "og:title")
    published = page.find("time", "itemprop", "datePublished") or page.find(
        "time", "itemprop", "dateCreated"
    )
    modified = page.find("time", "itemprop", "dateModified")
    published_text, modified_text = (
        times[0].text if times else None for times in (published, modified)
    )
    sources = [
        image.attributes.get("src") for image in page.find("img") if image.in_body
    ]
    return {
        **row,
        "page": page,
        "is_post": page.has_body and bool(titles),
        "title": titles[0].attributes.get("content") if titles else None,
        "published_text": published_text,
        "modified_text": modified_text,
        "date_published": parse_post_date(published_text),
        "date_modified": parse_post_date(modified_text),
        "tags": [
            tag.attributes.get("content")
            for tag in page.find("meta", "property", "article:tag")
        ],
        "images": [
            (position, src, repair_url(re.sub("^//", "http://", src)))
            for position, src in enumerate(sources, 1)
            if src and not src.endswith((".ico", ".svg", ".gif"))
        ],
        "links": {
            link.attributes.get("href") for link in page.find("a") if link.in_body
        }
        - {None},
    }


def _parse_image_file(row: dict) -> dict:
    content = row["content"]
    image_format, width, height, *exif_values = describe(content or b"")
    exif = {
        name: text if text and text.strip() else None
        for name, text in zip(EXIF_COLUMNS, exif_values)
    }
    return {
        **row,
        **exif,
        "status": (
            "missing_blob"
            if content is None
            else "ok" if image_format else "unreadable_image"
        ),
        "format": image_format,
        "file_size": None if content is None else len(content),
        "width": width,
        "height": height,
        "exif_date_text": exif["exif_date_time"],
        "exif_date_time": parse_capture_time(exif["exif_date_time"]),
    }


@cache
def naive(data_dir: str) -> ReferenceJobs:
    return ReferenceJobs(data_dir)


class ReferenceJobs:
    """Expected job outputs. Each method named after a job returns the rows that job should produce."""

    def __init__(self, data_dir: str):
        self.tables = {
            name: datasets.read(data_dir, name) for name in datasets.TABLE_SCHEMAS
        }
        fetches_by_id = {row["fetch_id"]: row for row in self.tables["crawl_pages"]}
        self.fetches = sorted(
            map(_parse_fetch, fetches_by_id.values()),
            key=lambda f: (f["fetched_at"], f["fetch_id"]),
        )
        self.fetched = group_rows(
            (f for f in self.fetches if f["html"] is not None), lambda f: f["url"]
        )
        self.versions = group_rows(
            (f for f in self.fetches if f["is_post"]), lambda f: f["url"]
        )
        self.files = {
            row["url"]: _parse_image_file(row) for row in self.tables["image_files"]
        }
        self.posts = {row["url"]: row for row in self.tables["blog_posts"]}
        images_by_post = group_rows(
            self.tables["blog_images"], lambda image: image["post_id"]
        )
        self.stored = {
            url: {i["url"]: i for i in images_by_post.get(post["id"], [])}
            for url, post in self.posts.items()
        }

    @cached_property
    def shown(self) -> dict[tuple[str, str], list[datetime]]:
        """Map each (post URL, image URL) pair to the fetch times when the post referenced the image, oldest first."""
        fetch_times = defaultdict(list)
        for url, versions in self.versions.items():
            for version in versions:
                for _, _, image_url in version["images"]:
                    fetch_times[url, image_url].append(version["fetched_at"])
        return dict(fetch_times)

    @cached_property
    def listed(self) -> set[str]:
        return {link["href"] for link in self.archive_links()} - {None}

    def status(self, url: str) -> str:
        return self.files[url]["status"] if url in self.files else "missing_blob"

    def problem(self, url: str) -> str | None:
        if url in self.versions:
            return None
        if url not in self.fetched:
            return "missing_page"
        return (
            "missing_title"
            if any(fetch["page"].has_body for fetch in self.fetched[url])
            else "no_body"
        )

    def needs(self) -> list[tuple[str, str]]:
        return [
            (post, image)
            for post, image in self.shown
            if image not in self.stored.get(post, {})
        ]

    def store_after(
        self, post_urls, from_scratch: bool = False
    ) -> dict[str, tuple[dict, dict]]:
        """Return the store after upserting ``post_urls``, as post URL -> (post values, images keyed by URL)."""
        posts = {} if from_scratch else dict(self.posts)
        posts.update(
            {url: self.versions[url][-1] for url in post_urls if url in self.versions}
        )
        images = {
            url: {} if from_scratch else dict(self.stored.get(url, {})) for url in posts
        }
        for url, image_url in self.shown:
            if url in post_urls and self.status(image_url) == "ok":
                images[url].setdefault(image_url, self.files[image_url])
        return {
            url: (select_columns(post, POST_VALUES.names), images[url])
            for url, post in posts.items()
        }

    def archive_months(self, sites=None):
        return [
            {
                "site_id": site["site_id"],
                "year": year,
                "month": month,
                "url": f"{site['base_url']}/{year}/{month:02}",
                "in_season": month >= (site["from_month"] or 1),
            }
            for site in (self.tables["blog_sites"] if sites is None else sites)
            for year in range(2000, 2021)
            for month in range(1, 13)
            if (year, month) >= (site["from_year"] or 2006, site["from_month"] or 1)
        ]

    def archive_links(self, sites=None):
        return [
            {
                "fetch_id": fetch["fetch_id"],
                "position": position,
                "archive_url": url,
                "href": link.attributes.get("href"),
                "link_text": link.text,
            }
            for url in {month["url"] for month in self.archive_months(sites)}
            for fetch in self.fetched.get(url, [])
            for position, link in enumerate(
                fetch["page"].find("a", "class", "j-day-subject-link"), 1
            )
        ]

    def extract_posts(self):
        columns = [
            "fetch_id",
            "url",
            "fetched_at",
            "title",
            "published_text",
            "modified_text",
            *POST_VALUES.names[1:],
        ]
        return [
            select_columns(fetch, columns) for fetch in self.fetches if fetch["is_post"]
        ]

    def parse_post_dates(self):
        text_counts = Counter(
            time.text for fetch in self.fetches for time in fetch["page"].find("time")
        )
        return [
            {"date_text": text, "occurrences": count, "parsed": parse_post_date(text)}
            for text, count in text_counts.items()
        ]

    def image_refs(self):
        return [
            {
                "fetch_id": fetch["fetch_id"],
                "position": position,
                "post_url": fetch["url"],
                "src": src,
                "image_url": url,
            }
            for fetch in self.fetches
            if fetch["is_post"]
            for position, src, url in fetch["images"]
        ]

    def image_dimensions(self):
        return [
            select_columns(
                file, ["url", "status", "format", "file_size", "width", "height"]
            )
            for file in self.files.values()
        ]

    def image_exif(self):
        columns = [
            "url",
            *(name.replace("date_time", "date_text") for name in EXIF_COLUMNS),
        ]
        return [
            select_columns(file, columns)
            for file in self.files.values()
            if file["status"] == "ok"
        ]

    def inspect_images(self):
        image_requests = [
            r
            for r in self.tables["crawl_requests"]
            if r["post_url"] is None and r["image_url"] is not None
        ]
        urls = {
            request["request_id"]: repair_url(request["image_url"])
            for request in image_requests
        }
        return [
            {"request_id": request_id, "url": url, "status": self.status(url)}
            | (
                select_columns(self.files[url], NULL_IMAGE_VALUES)
                if self.status(url) == "ok"
                else NULL_IMAGE_VALUES
            )
            for request_id, url in urls.items()
        ]

    def ingest_archive(self):
        return [
            {
                "post_url": url,
                **values,
                "image_url": image_url,
                **select_columns(image, NULL_IMAGE_VALUES),
            }
            for url, (values, images) in self.store_after(self.listed).items()
            for image_url, image in (images or {None: NULL_IMAGE_VALUES}).items()
        ]

    def ingest_to_database(self):
        return [
            {
                "post_url": url,
                "stored_post_id": self.posts.get(url, {}).get("id"),
                **values,
            }
            | {
                "image_url": image_url,
                "stored_image_id": image.get("id"),
                **select_columns(image, NULL_IMAGE_VALUES),
            }
            for url, (values, images) in self.store_after(self.listed).items()
            if url in self.listed and url in self.versions
            for image_url, image in (images or {None: NULL_IMAGE_VALUES}).items()
        ]

    def ingest_posts(self):
        requested_urls = {
            request["post_url"] for request in self.tables["crawl_requests"]
        } - {None}
        store, rows = self.store_after(requested_urls), []
        for url in requested_urls:
            values, images = store.get(url, (dict.fromkeys(POST_VALUES.names), {}))
            added_sizes = [
                images[image_url]["file_size"]
                for image_url in images.keys() - self.stored.get(url, {}).keys()
            ]
            outcome = self.problem(url) or (
                "updated" if url in self.posts else "inserted"
            )
            totals = {
                "images_added": len(added_sizes),
                "bytes_added": sum(added_sizes),
                "images": len(images),
            }
            rows.append({"post_url": url, "outcome": outcome, **values, **totals})
        return rows

    def dispatch_requests(self):
        sites = self.tables["blog_sites"]
        requests = self.tables["crawl_requests"]
        urls_by_site = {
            site["site_id"]: {link["href"] for link in self.archive_links([site])}
            - {None}
            for site in sites
        }
        targets = {}
        for request in requests:
            if request["post_url"] is not None:
                targets[request["request_id"]] = "post", {request["post_url"]}
            elif request["image_url"] is None:
                targets[request["request_id"]] = "archive", urls_by_site.get(
                    request["site_id"], set()
                )
        store = self.store_after(set().union(*(urls for _, urls in targets.values())))
        results = [
            (row["request_id"], "image", 1, int(row["status"] == "ok"), 0)
            for row in self.inspect_images()
        ]
        for request_id, (mode, urls) in targets.items():
            succeeded = urls & self.versions.keys()
            results.append(
                (
                    request_id,
                    mode,
                    len(urls),
                    len(succeeded),
                    sum(len(store[url][1]) for url in succeeded),
                )
            )
        return [
            dict(zip(["request_id", "mode", "targets", "succeeded", "images"], result))
            for result in results
        ]

    def rebuild_store(self):
        rows = []
        for url, (values, images) in self.store_after(
            self.versions, from_scratch=True
        ).items():
            images = list(images.values())
            totals = {
                "images": len(images),
                "image_bytes": sum(image["file_size"] for image in images),
                "pixels": sum(image["width"] * image["height"] for image in images),
                "cameras": len(
                    {image["exif_camera_model"] for image in images} - {None}
                ),
                "first_capture": min(
                    {image["exif_date_time"] for image in images} - {None}, default=None
                ),
            }
            rows.append({"url": url, **values, **totals})
        return rows

    def ingest_rejects(self):
        rejected_images = Counter(
            image
            for post, image in self.needs()
            if post in self.listed and self.status(image) != "ok"
        )
        archive_urls = {month["url"] for month in self.archive_months()}
        rejects = [
            ("archive", url, "missing_page", 1)
            for url in archive_urls - self.fetched.keys()
        ]
        rejects += [
            ("post", url, self.problem(url), 1)
            for url in self.listed
            if self.problem(url)
        ]
        rejects += [
            ("image", url, self.status(url), count)
            for url, count in rejected_images.items()
        ]
        return [
            dict(zip(["stage", "url", "reason", "affected"], reject))
            for reject in rejects
        ]

    def pending_downloads(self):
        return [
            {
                "image_url": url,
                "posts": len(refs),
                "first_wanted": min(self.shown[ref][0] for ref in refs),
                "failed_at": self.files.get(url, {}).get("fetched_at"),
            }
            for url, refs in group_rows(self.needs(), lambda ref: ref[1]).items()
            if self.status(url) == "missing_blob"
        ]

    def stale_images(self):
        return [
            {
                "image_id": image["id"],
                "post_id": image["post_id"],
                "image_url": image_url,
                "file_size": image["file_size"],
                "checked_at": versions[-1]["fetched_at"],
                "last_shown_at": self.shown.get((url, image_url), [None])[-1],
            }
            for url, versions in self.versions.items()
            for image_url, image in self.stored.get(url, {}).items()
            if image_url not in [ref_url for _, _, ref_url in versions[-1]["images"]]
        ]

    def prune_store(self):
        conclusive_fetches = [
            row
            for row in self.tables["crawl_pages"]
            if row["html"] is not None or row["http_status"] == 404
        ]
        latest_by_url = {
            row["url"]: row
            for row in sorted(
                conclusive_fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
            )
        }
        gone_at = {
            url: row["fetched_at"]
            for url, row in latest_by_url.items()
            if row["http_status"] == 404
        }
        stale_ids = {row["image_id"] for row in self.stale_images()}
        images_by_post = group_rows(
            self.tables["blog_images"], lambda image: image["post_id"]
        )
        retained_by_post = {
            post["id"]: [
                image
                for image in images_by_post.get(post["id"], [])
                if image["id"] not in stale_ids
            ]
            for post in self.tables["blog_posts"]
            if post["url"] not in gone_at
        }
        referenced_urls = {
            image["url"] for images in retained_by_post.values() for image in images
        }

        def summarize_post(post: dict) -> dict:
            images = images_by_post.get(post["id"], [])
            removed = [
                image
                for image in images
                if post["url"] in gone_at or image["id"] in stale_ids
            ]
            return {
                "post_id": post["id"],
                "gone_at": gone_at.get(post["url"]),
                "images_removed": len(removed),
                "bytes_removed": sum(image["file_size"] or 0 for image in removed),
                "files_released": sum(
                    image["url"] not in referenced_urls for image in removed
                ),
                "images_left": len(images) - len(removed),
            }

        return list(map(summarize_post, self.tables["blog_posts"]))

    def audit_stored_images(self):
        rows = []
        for image in self.tables["blog_images"]:
            file = self.files.get(
                image["url"], {"fetched_at": None, "status": "not_cached"}
            )
            status = file["status"]
            changed_fields = None
            current = NULL_IMAGE_VALUES
            if status == "ok":
                changed_fields = [
                    name for name in NULL_IMAGE_VALUES if image[name] != file[name]
                ]
                current = file
                status = "changed" if changed_fields else "same"
            rows.append(
                {
                    "image_id": image["id"],
                    **select_columns(image, ["post_id", "url"]),
                    "checked_at": file["fetched_at"],
                }
                | {
                    "status": status,
                    "changed_fields": changed_fields,
                    "current_size": current["file_size"],
                }
                | {
                    "current_width": current["width"],
                    "current_height": current["height"],
                }
            )
        return rows

    def export_photo_table(self):
        posts = {post["id"]: post for post in self.posts.values()}
        exif_fields = {
            "focal_mm": "focal_length",
            "exposure_seconds": "exposure_time",
            "f_number": "aperture_value",
        }
        return [
            {
                "image_id": image["id"],
                "image_url": image["url"],
                "post_id": post["id"],
                "post_url": post["url"],
            }
            | {
                "blog": host(post["url"]),
                **select_columns(post, ["title", "date_published", "tags"]),
            }
            | select_columns(
                image,
                ["file_size", "width", "height", "exif_camera_model", "exif_date_time"],
            )
            | {
                name: _parse_rational(image[f"exif_{suffix}"])
                for name, suffix in (exif_fields | {"iso": "iso"}).items()
            }
            | {"year": _get_published_year(post)}
            for image in self.tables["blog_images"]
            for post in [posts[image["post_id"]]]
        ]

    def crawl_coverage(self):
        rows = []
        for site in self.tables["blog_sites"]:
            archive_urls, links = {
                month["url"] for month in self.archive_months([site])
            }, self.archive_links([site])
            listed_urls = {link["href"] for link in links} - {None}
            items_by_metric = {
                "months_wanted": archive_urls,
                "months_found": archive_urls & self.fetched.keys(),
                "links_seen": links,
                "posts_listed": listed_urls,
                "posts_fetched": listed_urls & self.fetched.keys(),
                "posts_readable": listed_urls & self.versions.keys(),
                "posts_new": listed_urls & self.versions.keys() - self.posts.keys(),
            }
            rows.append(
                {
                    "site_id": site["site_id"],
                    **{name: len(items) for name, items in items_by_metric.items()},
                }
            )
        return rows

    def image_host_health(self):
        state_by_status = {
            "ok": "readable",
            "unreadable_image": "unreadable",
            "missing_blob": "failed",
            None: "absent",
        }
        rows = []
        for hostname, refs in group_rows(self.shown, lambda ref: host(ref[1])).items():
            states = {
                url: state_by_status[self.files.get(url, {}).get("status")]
                for _, url in refs
            }
            counts = {
                state: list(states.values()).count(state)
                for state in state_by_status.values()
            }
            affected_posts = {
                post for post, url in refs if states[url] in ("failed", "unreadable")
            }
            post_counts = {
                "posts": len({post for post, _ in refs}),
                "posts_harmed": len(affected_posts),
            }
            rows.append(
                {"host": hostname, "addresses": len(states), **counts, **post_counts}
            )
        return rows

    def link_discovery(self):
        discovered = dict.fromkeys(self.listed, (0, None))
        frontier, hops = self.listed, 0
        while frontier:
            hops, visited = hops + 1, set(discovered)
            for url in sorted(frontier & self.versions.keys()):
                for link in self.versions[url][-1]["links"]:
                    discovered.setdefault(link, (hops, url))
            frontier = discovered.keys() - visited
        return [
            {
                "url": url,
                "hops": hops,
                "is_post": url in self.versions,
                "found_on": parent,
            }
            for url, (hops, parent) in discovered.items()
        ]

    def post_link_rank(self):
        index = {url: i for i, url in enumerate(self.versions)}
        if not index:
            return []
        n = len(index)
        adjacency = np.zeros((n, n))
        for url, versions in self.versions.items():
            adjacency[
                index[url],
                [index[link] for link in versions[-1]["links"] & index.keys() - {url}],
            ] = 1
        out_degree = adjacency.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / n
        )
        scores = np.linalg.solve(
            np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
        )
        return [
            {
                "url": url,
                "links_in": adjacency[:, i].sum(),
                "links_out": adjacency[i].sum(),
                "score": scores[i],
            }
            for url, i in index.items()
        ]

    def stream_ingest(self):
        return [
            {
                "url": url,
                **values,
                "images": len(images),
                "image_bytes": sum(
                    image["file_size"] or 0 for image in images.values()
                ),
                "with_camera": sum(
                    image["exif_camera_model"] is not None for image in images.values()
                ),
            }
            for url, (values, images) in self.store_after(self.versions).items()
            if url in self.versions
        ]

    def stream_retry_images(self):
        return [
            (
                {
                    "post_url": post_url,
                    "image_url": url,
                    "outcome": "stored",
                    **select_columns(self.files[url], NULL_IMAGE_VALUES),
                }
                if self.status(url) == "ok"
                else {
                    "post_url": post_url,
                    "image_url": url,
                    "outcome": self.status(url),
                    **NULL_IMAGE_VALUES,
                }
            )
            for post_url, url in self.needs()
        ]

    def stream_late_files(self):
        rows = []
        for (post_url, image_url), (first_referenced_at, *_) in self.shown.items():
            file = self.files.get(
                image_url,
                {"status": "waiting", "fetched_at": None, **NULL_IMAGE_VALUES},
            )
            fetched_at = file["fetched_at"]
            wait_seconds = fetched_at and max(
                int((fetched_at - first_referenced_at).total_seconds()), 0
            )
            times = {
                "wanted_at": first_referenced_at,
                "file_at": fetched_at,
                "wait_seconds": wait_seconds,
            }
            urls = {"post_url": post_url, "image_url": image_url}
            rows.append(
                {
                    **urls,
                    "status": file["status"],
                    **times,
                    **select_columns(file, ["width", "height"]),
                }
            )
        return rows

    def stream_fetch_health(self):
        hourly_fetches = group_rows(
            self.fetches, lambda f: (host(f["url"]), f["fetched_at"].timetuple()[:4])
        )
        return [
            {
                "host": hostname,
                "hour_start": datetime(*hour, tzinfo=UTC),
                "fetches": len(fetches),
                "failures": sum(fetch["html"] is None for fetch in fetches),
                "not_found": sum(fetch["http_status"] == 404 for fetch in fetches),
                "server_errors": sum(
                    fetch["http_status"] in range(500, 600) for fetch in fetches
                ),
                "no_answer": sum(fetch["http_status"] is None for fetch in fetches),
                "html_bytes": sum(
                    len((fetch["html"] or "").encode()) for fetch in fetches
                ),
            }
            for (hostname, hour), fetches in hourly_fetches.items()
        ]

    def stream_crawl_runs(self):
        rows, open_runs = [], {}
        for fetch in self.fetches:
            hostname = host(fetch["url"])
            fetched_at = fetch["fetched_at"]
            if (
                hostname not in open_runs
                or (fetched_at - open_runs[hostname]["ended"]).total_seconds() > 1800
            ):
                open_runs[hostname] = {
                    "host": hostname,
                    "started": fetched_at,
                    "ended": fetched_at,
                    "fetches": 0,
                    "failures": 0,
                }
                rows.append(open_runs[hostname])
            run = open_runs[hostname]
            failures = run["failures"] + (fetch["html"] is None)
            run.update(
                ended=fetched_at,
                fetches=run["fetches"] + 1,
                failures=failures,
                last_url=fetch["url"],
            )
        return rows

    def stream_upsert_posts(self):
        records = sorted(
            self.tables["post_records"],
            key=lambda record: (record["scraped_at"], record["record_id"]),
        )
        posts = self.posts | {
            record["url"]: record for record in records if record["url"] is not None
        }
        return [
            {
                "url": url,
                "stored_id": self.posts.get(url, {}).get("id"),
                **select_columns(post, POST_VALUES.names),
                "record_id": post.get("record_id"),
            }
            for url, post in posts.items()
        ]

    def stream_top_tags(self):
        rows = []
        for year, posts in group_rows(
            self.stream_upsert_posts(), _get_published_year
        ).items():
            tag_counts = Counter(
                tag
                for post in posts
                for tag in post["tags"] or []
                if tag not in (None, "p-news")
            )
            sorted_counts = sorted(tag_counts.values(), reverse=True)
            rows += [
                {
                    "year": year,
                    "tag": tag,
                    "uses": n,
                    "rank": sorted_counts.index(n) + 1,
                }
                for tag, n in tag_counts.items()
            ]
        return [row for row in rows if row["rank"] <= 5]

    def stream_append_images(self):
        post_ids = {post["id"] for post in self.posts.values()}
        images_by_key = {
            (image["post_id"], image["url"]): image
            for image in self.tables["blog_images"]
        }
        rows = []
        for _, record in sorted(
            {
                record["record_id"]: record for record in self.tables["image_records"]
            }.items()
        ):
            key = record["post_id"], record["url"]
            if None in key or key[0] not in post_ids:
                outcome = "null_key" if None in key else "unknown_post"
            elif key in images_by_key:
                outcome = (
                    "duplicate"
                    if "record_id" in images_by_key[key]
                    else "already_stored"
                )
            else:
                outcome, images_by_key[key] = "inserted", record
            size = images_by_key.get(key, NULL_IMAGE_VALUES)["file_size"]
            rows.append(
                {
                    **select_columns(record, ["record_id", "post_id", "url"]),
                    "outcome": outcome,
                    "stored_size": size,
                }
            )
        return rows

    def stream_iso_report(self):
        records = {
            record["record_id"]: record for record in self.tables["image_records"]
        }
        inserted = [
            records[row["record_id"]]
            for row in self.stream_append_images()
            if row["outcome"] == "inserted"
        ]
        images = self.tables["blog_images"] + [
            record for record in inserted if (record["exif_iso"] or "").strip()
        ]
        year_by_post = {
            post["id"]: _get_published_year(post) for post in self.posts.values()
        }
        rows = []
        for iso, group in group_rows(images, lambda image: image["exif_iso"]).items():
            counts = Counter(year_by_post[image["post_id"]] for image in group)
            rows.append(
                {
                    "exif_iso": iso,
                    **{str(y): counts[y] for y in range(2008, 2020)},
                    "total": len(group),
                }
            )
        return [
            row for row in rows if row["exif_iso"] is not None and row["total"] >= 100
        ]


def _parse_rational(text: str | None) -> float | None:
    ratio = re.fullmatch("([0-9]+)(?:/([0-9]+))?", text or "")
    return int(ratio[1]) / int(ratio[2] or 1) if ratio and int(ratio[2] or 1) else None


def _get_published_year(post: dict) -> int | None:
    return post["date_published"] and post["date_published"].year
