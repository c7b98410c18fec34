"""Small test datasets. All pages, URLs and malformed values in them are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shutterlake.sources import schemas
from tests.support import pictures
from tests.support.compare import utc

TABLE_SCHEMAS = {
    "blog_sites": schemas.SITES,
    "crawl_requests": schemas.REQUESTS,
    "crawl_pages": schemas.PAGES,
    "image_files": schemas.FILES,
    "blog_posts": schemas.POSTS,
    "blog_images": schemas.IMAGES,
    "post_records": schemas.POST_RECORDS,
    "image_records": schemas.IMAGE_RECORDS,
}


def create_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts. Columns missing from a row are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to a data directory as Parquet; omitted tables are written empty."""
    return write_tables(
        data_dir, **{name: tables.get(name, []) for name in TABLE_SCHEMAS}
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write only the given tables to a data directory as Parquet."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_post_html(
    title="Title", published="2015-03-05T14:30:09Z", tags=(), images=(), links=()
) -> str:
    head = (
        f'<meta property="og:title" content="{title}">'
        if title
        else '<meta property="og:title">'
    )
    head += "".join(f'<meta property="article:tag" content="{tag}">' for tag in tags)
    body = "".join(f'<p><img src="{src}">' for src in images) + "".join(
        f'<a href="{url}">more</a>' for url in links
    )
    time = f'<time itemprop="datePublished">{published}</time>' if published else ""
    return f'<html><head>{head}</head><body>{time}<div id="entrytext">{body}</div><img src="http://h/foot.png">'


def make_archive_html(*urls: str | None) -> str:
    hrefs = ("" if url is None else f' href="{url}"' for url in urls)
    return (
        "<ul>"
        + "".join(
            f'<li><a class="j-day-subject-link"{href}> <b>A</b> post</a>'
            for href in hrefs
        )
        + "</ul>"
    )


_HOSTS = ["http://blog1.example"] * 4 + [
    "http://BLOG1.example",
    "https://блог.EXAMPLE:81",
    "http://blog2.example",
    "",
]
_POST_URLS = [f"{_HOSTS[n % len(_HOSTS)]}/{n}.html" for n in range(150)] + [
    "",
    "http://blog1.example/0.html ",
]
_IMAGE_URLS = [
    f"http://{host}/{n}.jpg"
    for n in range(20)
    for host in ("blog1.example", "IMG.example:8080")
]
_IMAGE_SOURCES = [
    *_IMAGE_URLS,
    *[
        "//blog1.example/1.jpg",
        "http:/blog1.example/2.jpg",
        "http:///blog1.example/3.jpg",
        "../4.jpg",
    ],
    *[
        "",
        "http://h/a.gif",
        "http://h/a.GIF",
        "http://h/a.jpg?w=1&amp;v=2",
        " http://blog1.example/5.jpg",
    ],
]
_TAGS = [
    *"aaabbcdefA",
    " a",
    "",
    "й",
    "и\N{COMBINING BREVE}",
    "Ａ",
    "😀",
    "p-news",
    None,
]
_EDGE_CASE_TAGS = ['{"x", y}', "back\\slash", "NULL"]
_DATES = [
    *[
        None,
        utc(2006),
        utc(2008),
        utc(2008, 12, 31, 23, 59, 59, 999999),
        utc(2009),
        utc(2009, 6, 15, 12),
    ],
    *[
        utc(2009, 6, 15, 14),
        utc(2009, 6, 15, 16, 0, 0, 1),
        utc(2010, 4, 3, 14, 10),
        utc(2019, 12, 31, 23),
        utc(2020),
    ],
]
_CAPTURE_TIMES = [
    *_DATES,
    utc(1),
    utc(1969, 12, 31, 23, 59, 59, 500000),
    utc(2004, 1, 3),
    utc(2004, 1, 2, 23, 59, 59),
]
_CAPTURE_TIME_STRINGS = [
    *[
        None,
        "",
        "2015:03:05 14:30:09",
        "2015-3-5t4:3z",
        "2015:03:05\N{NO-BREAK SPACE}\t1:2:3",
        "0001:01:01 00:00:00",
    ],
    *[
        "2015:03-05 14:30:09",
        "0000:01:01 00:00:00",
        "2015:02:30 10:00:00",
        "2015:03:05 14:30:60",
    ],
]
_DATE_STRINGS = [
    None,
    "2009-06-15T12:00:00Z",
    "1 января 2019, 0:05",
    "<a>31 мая 2010</a> года,9:5:7 ",
    "вчера, 10:00",
]
_MONTHS = [
    "2006/02",
    "2019/10",
    "2019/11",
    "2020/01",
    "2020/01",
    "2020/12",
    "2021/01",
    "2020/1",
    "2020/02/",
]
_ARRIVAL_TIMES = [
    utc(2021, 1, day) + timedelta(minutes=minutes)
    for day in (5, 25)
    for minutes in (0, 30, 59, 90, 150)
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables by sampling small pools of edge-case values, so ties and key collisions are frequent."""
    rng = random.Random(seed)
    posts = [
        {"id": 2**40 + 3 * i, "url": url, **_generate_post_values(rng)}
        for i, url in enumerate(rng.sample(_POST_URLS, 120))
    ]
    return {
        "blog_sites": [
            {
                "site_id": 1,
                "base_url": "http://blog1.example",
                "from_year": 2019,
                "from_month": 11,
            },
            {
                "site_id": 2,
                "base_url": "http://blog1.example",
                "from_year": 2020,
                "from_month": None,
            },
            {
                "site_id": 3,
                "base_url": "http://blog2.example",
                "from_year": None,
                "from_month": 3,
            },
            {
                "site_id": 4,
                "base_url": "http://blog3.example/",
                "from_year": 2019,
                "from_month": 14,
            },
            {
                "site_id": 5,
                "base_url": "http://blog4.example",
                "from_year": 2021,
                "from_month": 1,
            },
        ],
        "crawl_requests": [
            {
                "request_id": i,
                "site_id": rng.choice([2, 3, 5, 6]),
                "post_url": rng.choice([None, None, rng.choice(_POST_URLS)]),
                "image_url": rng.choice([None, rng.choice(_IMAGE_SOURCES)]),
            }
            for i in range(150)
        ],
        "crawl_pages": _with_duplicates(rng, _generate_pages(rng)),
        "image_files": _files(rng),
        "blog_posts": posts,
        "blog_images": _generate_images(rng, posts),
        "post_records": _with_duplicates(rng, _generate_post_records(rng, posts)),
        "image_records": _with_duplicates(rng, _generate_image_records(rng, posts)),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_post_values(rng: random.Random) -> dict:
    long_tag_list = [f"t{i}" for i in rng.sample(range(16), 12)] + ["a"]
    return {
        "title": rng.choice([None, "", "Мост ", "Two words", "long " * 8000]),
        "date_published": rng.choice(_DATES),
        "date_modified": rng.choice(_DATES[:3]),
        "tags": rng.choice(
            [
                None,
                _EDGE_CASE_TAGS,
                long_tag_list,
                *(rng.choices(_TAGS, k=size) for size in range(7)),
            ]
        ),
    }


def _generate_image_values(rng: random.Random, capture_times: list) -> dict:
    return {
        "file_size": rng.choice([None, 0, 10, 10, 5000, 2**33]),
        "width": rng.choice([None, 0, 600, 900, 1000]),
        "height": rng.choice([None, 600, 700, 900]),
        "exif_camera_model": rng.choice(
            [None, "", "\N{NO-BREAK SPACE}", "cam-a", "Cam-A ", *["Cam-A", "Cam-B"] * 6]
        ),
        "exif_focal_length": rng.choice([None, "50", "61/10", "200", "0/0", " 50"]),
        "exif_exposure_time": rng.choice([None, "1/250", "1/4", "2", "0", "\t"]),
        "exif_date_time": rng.choice(capture_times),
        "exif_aperture_value": rng.choice([None, "14/5", "28/10", "8", "1/0", "2.8"]),
        "exif_iso": rng.choice(
            [None, "", "200", "200", "1600", " 200", "[100, 100]", "99999999999"]
        ),
    }


def _generate_images(rng: random.Random, posts: list[dict]) -> list[dict]:
    keys = [
        (post["id"], url)
        for post in posts[:100]
        for url in rng.sample(_IMAGE_URLS, rng.randrange(1, 36))
    ]
    keys += [
        (post["id"], f"http://h/series{n + step}.jpg")
        for n, post in enumerate(posts[:40])
        for step in (0, 1)
    ]
    keys += [
        (post["id"], f"http://h/shared{rng.randrange(30)}.png")
        for post in posts[40:110]
    ]
    return [
        {
            "id": -i,
            "post_id": post_id,
            "url": url,
            **_generate_image_values(rng, _CAPTURE_TIMES),
        }
        for i, (post_id, url) in enumerate(keys)
    ]


def _generate_post_records(rng: random.Random, posts: list[dict]) -> list[dict]:
    edits = [_generate_post_values(rng) for _ in range(3)]
    versions = [
        {"url": rng.choice([None, *_POST_URLS[-60:]]), **_generate_post_values(rng)}
        for _ in range(80)
    ]
    versions += [
        {"url": rng.choice([None, _POST_URLS[0], _POST_URLS[0]]), **rng.choice(edits)}
        for _ in range(120)
    ]
    versions += [
        {name: post[name] for name in ["url", *schemas.POST_VALUES.names]}
        for post in posts[:10]
    ]
    rng.shuffle(versions)
    return [
        {"record_id": n, "scraped_at": rng.choice(_ARRIVAL_TIMES), **version}
        for n, version in enumerate(versions)
    ]


def _generate_image_records(rng: random.Random, posts: list[dict]) -> list[dict]:
    post_ids = [None, 7, posts[-1]["id"] + 1, *(post["id"] for post in posts[95:105])]
    return [
        {
            "record_id": i,
            "scraped_at": rng.choice(_ARRIVAL_TIMES),
            "post_id": rng.choice(post_ids),
            "url": rng.choice([None, "", f"{_IMAGE_URLS[0]} ", *_IMAGE_URLS[:8]]),
            **_generate_image_values(rng, _CAPTURE_TIME_STRINGS),
        }
        for i in range(300)
    ]


def _generate_pages(rng: random.Random) -> list[dict]:
    pages = []
    for url in rng.choices(_POST_URLS, k=260):
        html = make_post_html(
            rng.choice([None, "Мост &amp; tram", " padded "]),
            rng.choice(_DATE_STRINGS),
            rng.choices(_TAGS[:-1], k=rng.randrange(3)),
            rng.choices(_IMAGE_SOURCES, k=rng.randrange(7)),
            rng.choices(
                [*_POST_URLS, url, "http://elsewhere.example/"], k=rng.randrange(4)
            ),
        )
        malformed = [
            None,
            "",
            html.replace("og:title", "title"),
            html.replace("entrytext", "other"),
            html[:-60],
        ]
        pages.append((url, rng.choice([html] * 10 + malformed)))
    for base_url in (
        "http://blog1.example",
        "http://blog2.example",
        "http://blog3.example/",
        "http://blog4.example",
    ):
        for month in _MONTHS:
            archive_html = make_archive_html(
                *rng.choices([None, *_POST_URLS[::2]], k=8), None
            )
            pages.append(
                (f"{base_url}/{month}", rng.choice([archive_html] * 5 + [None, ""]))
            )
    rng.shuffle(pages)
    return [
        {
            "fetch_id": i,
            "url": url,
            "fetched_at": rng.choice(_ARRIVAL_TIMES),
            "http_status": rng.choice([None, 404, 500, 599]) if html is None else 200,
            "html": html,
        }
        for i, (url, html) in enumerate(pages)
    ]


def _files(rng: random.Random) -> list[dict]:
    contents = [
        *[
            None,
            b"",
            b"<html>Not found</html>",
            pictures.make_jpeg(900, 600, pictures.make_exif())[:40],
        ],
        pictures.make_jpeg(900, 600, pictures.make_exif()),
        pictures.make_jpeg(
            600,
            900,
            pictures.make_exif(
                ">", model=b"  \0", taken=b"0000:00:00 00:00:00\0", iso=(100, 100)
            ),
        ),
        pictures.make_png(
            70000, 70000, pictures.make_exif(model="Камера \0".encode(), focal=(0, 0))
        ),
        pictures.make_webp(30, 20, pictures.make_exif(taken=b"1980-1-1T0:0Z\0")),
        *[
            pictures.make_exif(">", size=(40, 30)),
            pictures.make_gif(1, 1),
            pictures.make_bmp(8, -4),
        ],
    ]
    urls = [
        *_IMAGE_URLS[:-4],
        "http://h/a.GIF",
        "http://h/a.jpg?w=1&v=2",
        "http://h/never%20shown.jpg",
        "",
    ]
    return [
        {
            "url": url,
            "fetched_at": rng.choice(_ARRIVAL_TIMES),
            "content": contents[i % len(contents)],
        }
        for i, url in enumerate(urls)
    ]
