"""End-to-end CLI tests, from crawl data to rendered charts."""

from __future__ import annotations

import pytest

from shutterlake.cli import main
from tests.support import datasets, pictures
from tests.support.compare import utc

SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"


@pytest.fixture
def crawl_dir(tmp_path):
    image_urls = [f"http://h/{i}.jpg" for i in range(500)]
    pages = {
        "http://blog/2015/02": datasets.make_archive_html("http://blog/early.html"),
        "http://blog/2015/03": datasets.make_archive_html("http://blog/1.html"),
        "http://blog/early.html": datasets.make_post_html(),
        "http://blog/1.html": datasets.make_post_html(images=image_urls),
    }
    # Synthetic camera model containing characters that are invalid in XML.
    content = pictures.make_jpeg(900, 600, pictures.make_exif(model=b"<Cam>\x01& Co\0"))
    return datasets.write_tables(
        tmp_path / "crawl",
        blog_sites=[{"site_id": 1, "base_url": "http://blog"}],
        crawl_pages=[
            {"fetch_id": fetch_id, "url": url, "fetched_at": utc(2021), "html": html}
            for fetch_id, (url, html) in enumerate(pages.items())
        ],
        image_files=[
            {"url": url, "fetched_at": utc(2021), "content": content}
            for url in image_urls
        ],
    )


def test_reports_missing_required_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["stream_ingest", "--data-dir", "crawl"])

    assert "required: --inbox, --output" in capsys.readouterr().err
