"""Test live fetching with a stubbed network. No real requests are sent."""

import io
import time
from email.message import Message
from itertools import pairwise
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from prospectra.operators import live_fetch
from prospectra.operators.live_fetch import PolitenessPolicy
from prospectra.plans import crawl, scrape
from tests.support import plain
from tests.support.compare import rows_of, collect_sorted_tuples
from tests.support.tables import (
    SITE,
    detail_page,
    detail_url,
    make_table_df,
    link,
    write_tables,
)


def test_requests_are_sequential_and_rate_limited_per_lane(spark, with_settings):
    def slow_transport(*_):
        start_time = time.time()
        time.sleep(0.01)
        return 200, f"{start_time} {time.time()}"

    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    politeness = PolitenessPolicy(lanes=2, delay_seconds=0.02)
    links_df = make_table_df(
        spark,
        "ramz_links",
        [link(i, str(i), site=f"{i % 3}.example.org") for i in range(90)],
    )
    responses_df = live_fetch.fetch_requests(
        live_fetch.build_page_requests(links_df), politeness, slow_transport
    )
    responses_by_lane = plain.group_rows(
        rows_of(live_fetch.assign_lanes(responses_df, politeness)), "host", "lane"
    )
    assert (
        len(responses_by_lane) == 6 and sum(map(len, responses_by_lane.values())) == 90
    )
    for responses in responses_by_lane.values():
        intervals = sorted(
            tuple(map(float, response["body"].split())) for response in responses
        )
        assert all(start - end >= 0.019 for (_, end), (start, _) in pairwise(intervals))


def test_rerun_retries_only_transient_failures(spark, tmp_path):
    def flaky_transport(url, *_):
        if url.endswith("slow"):
            raise TimeoutError("timed out")
        return int(url[-3:]), "first answer"

    urls = [
        *(
            f"https://{SITE}/{path}"
            for path in ("200", "200", "404", "429", "503", "slow")
        ),
        "file:///secret",
        "",
        None,
    ]
    input_dir = write_tables(
        tmp_path, ramz_links=[link(i, url=url) for i, url in enumerate(urls)]
    )

    def fetch(transport):
        return crawl.fetch_live_pages(
            spark,
            input_dir,
            tmp_path / "out",
            politeness=PolitenessPolicy(delay_seconds=0),
            transport=transport,
        )

    first_run_rows = collect_sorted_tuples(fetch(flaky_transport), "status", "error")
    assert first_run_rows == [
        (None, "timed out"),
        (200, None),
        (404, None),
        (429, None),
        (503, None),
    ]
    retried_df = fetch(lambda *_: (200, "second answer")).filter(
        "body = 'second answer'"
    )
    assert collect_sorted_tuples(retried_df, "url") == [(url,) for url in urls[3:6]]


def test_initial_crawl_fetches_only_pages_required_for_scraping(spark, tmp_path):
    pages = {
        (
            f"https://{SITE}/index.php",
            "GET",
        ): "<form action=find.php><select><option value=1>Arts",
        (
            f"https://{SITE}/find.php",
            "POST",
        ): "<a href='/ar/dynamique/filiere.php?id=120001'>",
        (detail_url("120001"), "GET"): detail_page(university="Found by form"),
        (detail_url("210101", "b.example.org"), "HEAD"): None,
        (detail_url("210101", "b.example.org"), "GET"): detail_page(
            university="Found by probe"
        ),
    }

    def fake_transport(url, method, *_):
        return (200, pages[url, method]) if (url, method) in pages else (404, None)

    crawl_dir = tmp_path / "data"
    no_delay_policy = PolitenessPolicy(delay_seconds=0)
    counts_df = crawl.crawl_sites(
        spark,
        crawl_dir,
        sites=[SITE, "b.example.org"],
        politeness=no_delay_policy,
        transport=fake_transport,
    )
    assert dict(collect_sorted_tuples(counts_df.groupBy("method").sum("count"))) == {
        "GET": 5,
        "POST": 1,
        "HEAD": 2 * 30 * (9 + 1),
    }
    assert collect_sorted_tuples(
        scrape.scrape_to_catalogue(spark, crawl_dir), "source", "bac_type", "university"
    ) == [
        ("form", "Arts", "Found by form"),
        ("pattern", "رياضيات", "Found by probe"),
    ]


@pytest.mark.parametrize(
    ("method", "status", "sent", "answer"),
    [
        ("GET", 200, ("https://a/%D8%A7?nbac=1", None), (200, "ا")),
        ("POST", 503, ("https://a/%D8%A7", b"nbac=1"), (503, "ا")),
        ("HEAD", 404, ("https://a/%D8%A7?nbac=1", None), (404, None)),
    ],
)
def test_send_request_encodes_request_and_decodes_response(
    monkeypatch, method, status, sent, answer
):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.data, request.method, timeout) == (
            *sent,
            method,
            3,
        )
        headers = Message()
        body = io.BytesIO("ا".encode("cp1256"))
        headers["Content-Type"] = "text/html; charset=windows-1256"
        if status != 200:
            raise HTTPError(request.full_url, status, "refused", headers, body)
        return addinfourl(body, headers, request.full_url, status)

    monkeypatch.setattr(live_fetch, "urlopen", fake_urlopen)
    assert live_fetch.send_request("https://a/ا", method, "nbac=1", 3) == answer
