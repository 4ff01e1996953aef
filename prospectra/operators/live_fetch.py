"""Fetching pages from live sites without overloading any of them.

A site's URLs are dealt into a fixed number of *lanes*. A lane lies in one task and sends one request at a time,
each after a pause, so a site never sees more requests at once than it has lanes, however large the cluster is.
"""

import sys
import time
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from prospectra.functions.urls import web_page_url
from prospectra.schemas import TABLE_SCHEMAS
from prospectra.session import repartition_fixed

# The fetch loop travels with its tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_HEADERS = {
    "User-Agent": "prospectra",
    "Accept": "text/html",
    "Accept-Language": "ar",
}

_MAX_CONCURRENT_LANES_PER_TASK = 32

# Sends a request (URL, method, form fields, timeout in seconds) and returns its status and body.
Transport = Callable[[str, str, str | None, float], tuple[int, str | None]]


class PolitenessPolicy(NamedTuple):
    """How hard one site may be pressed."""

    lanes: int = 15
    delay_seconds: float = 1.0
    timeout_seconds: float = 30.0


def send_request(
    url: str, method: str, params: str | None, timeout: float
) -> tuple[int, str | None]:
    """Send one HTTP request. Form fields go in the body of a POST and otherwise in the query."""
    form = params.encode() if params is not None and method == "POST" else None
    if params and form is None:
        url += ("&" if "?" in url else "?") + params
    request = Request(
        quote(url, safe="%/:=&?~#+!$,;'@()*[]"), form, REQUEST_HEADERS, method=method
    )
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as refusal:
        response = refusal
    with response:
        content = response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )
        return response.status, None if method == "HEAD" else content


def build_page_requests(links: DataFrame, method: str = "GET") -> DataFrame:
    """One request for each distinct http or https URL of the links."""
    urls = (
        links.where(F.isnotnull(web_page_url("url")))
        .groupBy("url")
        .agg(F.min("site").alias("site"))
    )
    return urls.select(
        "site",
        "url",
        F.lit(method).alias("method"),
        F.lit(None).cast("string").alias("params"),
    )


def filter_uncaptured(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The requests without form fields that ``responses`` has no capture of."""
    captured = responses.where("params IS NULL").select("url", "method").distinct()
    return requests.join(captured, ["url", "method"], "left_anti").select(
        requests.columns
    )


def assign_lanes(
    requests: DataFrame, politeness: PolitenessPolicy = PolitenessPolicy()
) -> DataFrame:
    """Add the ``host`` that each request goes to and its ``lane`` there."""
    host = F.lower(F.regexp_extract("url", "//([^/?#]*)", 1))
    return requests.withColumns(
        {
            "host": host,
            "lane": F.pmod(F.xxhash64("url", "params"), F.lit(politeness.lanes)),
        }
    )


def fetch_requests(
    requests: DataFrame,
    politeness: PolitenessPolicy = PolitenessPolicy(),
    transport: Transport = send_request,
) -> DataFrame:
    """Send the requests and return their captures as rows of ``responses``. A network error is a capture too.

    Every action on the result sends the requests again, so write it once and read that.
    """
    schema = TABLE_SCHEMAS["responses"]
    arrow_schema = to_arrow_schema(schema)

    def capture(request: dict) -> dict:
        time.sleep(politeness.delay_seconds)
        try:
            status, body = transport(
                request["url"],
                request["method"],
                request["params"],
                politeness.timeout_seconds,
            )
            answer = {"status": status, "body": body}
        except (OSError, HTTPException, ValueError, LookupError) as error:
            answer = {"error": str(error) or type(error).__name__}
        return request | answer | {"fetched_at": datetime.now(UTC)}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_LANES_PER_TASK) as pool:
            for batch in batches:
                lanes = defaultdict(list)
                for request in batch.to_pylist():
                    lanes[request["host"], request["lane"]].append(request)
                for captures in pool.map(
                    lambda lane: [capture(request) for request in lane], lanes.values()
                ):
                    yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    laned = repartition_fixed(assign_lanes(requests, politeness), "host", "lane")
    # Ordering by a hash mixes a task's lanes into every batch, so that they can wait side by side.
    captures = laned.sortWithinPartitions(F.hash("url")).mapInArrow(
        fetch_partition, schema
    )
    return captures.withColumn(
        "response_id", F.xxhash64("url", "method", "params", "fetched_at")
    )
