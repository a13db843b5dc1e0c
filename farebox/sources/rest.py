"""Paginated JSON endpoints: page reading, record flattening and request fetching.

A page store holds one row per fetched page (``feed, page_number, body``).
``pages_until_empty`` keeps, per feed, the pages before the first empty one
(found with a per-feed aggregate, not a driver loop). ``records`` explodes the
JSON arrays into one row per record with its 0-based position, and
``normalize`` renames fields to snake case, flattens nested objects with
``__`` and moves list fields to child rows keyed by parent record and
position.

``fetch_requests`` fetches URLs on executors (``mapInPandas``): each request
row's ``Link``-header chain is followed inside one task, with an optional
bearer token. The transport can be replaced, for other protocols and in tests.
"""

from __future__ import annotations

import re
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from farebox.functions.time import parse_wall_clock


class PageReadError(RuntimeError):
    """A page could not be read or is not a JSON array."""


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s)
    return re.sub(r"_+", "_", s).strip("_").lower()


def _page_array(body: str = "body"):
    return F.from_json(F.col(body), ArrayType(StringType()))


def pages_until_empty(pages: DataFrame) -> DataFrame:
    """Per feed, the pages numbered below its first empty page (all pages if none).

    A kept page whose body is not a JSON array fails the load; later pages are
    never looked at.
    """
    parsed = pages.withColumn("__records", _page_array())
    first_empty = parsed.where(F.size("__records") == 0).groupBy("feed").agg(F.min("page_number").alias("__stop"))
    kept = parsed.join(first_empty, "feed", "left").where(
        F.col("__stop").isNull() | (F.col("page_number") < F.col("__stop"))
    )
    bad = kept.where(F.col("__records").isNull()).select("feed", "page_number").limit(1).collect()
    if bad:
        raise PageReadError(f"page {bad[0]['page_number']} of feed {bad[0]['feed']} is not a JSON array")
    return kept.drop("__stop")


def records(pages: DataFrame) -> DataFrame:
    """One row per record: feed, page_number, record_index and the record's JSON text."""
    exploded = pages.select("feed", "page_number", F.posexplode("__records").alias("record_index", "record"))
    return exploded.select("feed", "page_number", F.col("record_index").cast("int"), "record")


def _flatten(schema: StructType, prefix: list[str], path: list[str]):
    cols, lists = [], []
    for field in schema.fields:
        name_path = path + [field.name]
        out_name = "__".join(prefix + [snake_case(field.name)])
        if isinstance(field.dataType, StructType):
            sub_cols, sub_lists = _flatten(field.dataType, prefix + [snake_case(field.name)], name_path)
            cols += sub_cols
            lists += sub_lists
        elif isinstance(field.dataType, ArrayType):
            lists.append((out_name, name_path))
        else:
            cols.append((out_name, name_path))
    return cols, lists


def normalize(
    recs: DataFrame,
    schema: StructType,
    timestamps: set[str] | None = None,
    left_out: set[str] | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Tabular records and child tables from record JSON parsed with ``schema``.

    Returns (parent rows, {list field: child rows}). ``timestamps`` names
    output columns of ``yyyy-MM-dd HH:mm:ss`` text to parse. Output columns in
    ``left_out`` are not kept; all others are, whatever the records hold.
    """
    parsed = recs.withColumn("__r", F.from_json("record", schema))
    cols, lists = _flatten(schema, [], [])
    cols = [(name, path) for name, path in cols if name not in (left_out or ())]
    timestamps = timestamps or set()
    keys = ["feed", "page_number", "record_index"]

    def value(name: str, path: list[str]):
        c = F.col("__r")
        for p in path:
            c = c.getField(p)
        if name in timestamps:
            c = parse_wall_clock(c)
        return c.alias(name)

    flat = parsed.select(*keys, *[value(n, p) for n, p in cols])
    children = {}
    for name, path in lists:
        c = F.col("__r")
        for p in path:
            c = c.getField(p)
        children[name] = parsed.select(*keys, F.posexplode(c).alias("list_index", "value"))
    return flat, children


# ---------------------------------------------------------------------------
# Fetching


Transport = Callable[[str, dict], tuple[int, dict, str]]


def http_transport(url: str, headers: dict) -> tuple[int, dict, str]:
    """GET ``url``; returns (status, headers, body text)."""
    req = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(req, timeout=60) as resp:
        return resp.status, dict(resp.headers.items()), resp.read().decode("utf-8")


LINK_NEXT = re.compile(r'<([^>]+)>\s*;\s*rel="?next"?')


def next_link(headers: dict) -> str | None:
    link = next((v for k, v in headers.items() if k.lower() == "link"), None)
    if not link:
        return None
    m = LINK_NEXT.search(link)
    return m.group(1) if m else None


FETCH_SCHEMA = "request_key string, url string, page int, status int, body string"


def fetch_requests(
    requests: DataFrame,
    transport_factory: Callable[[], Transport] = lambda: http_transport,
    token: str | None = None,
    follow_links: bool = True,
) -> DataFrame:
    """Fetch JSON for each (request_key, url) row on the executors.

    Each request's ``Link: <...>; rel="next"`` chain is followed within one
    task; requests are spread over tasks by Spark. A non-2xx status fails the
    task (and so the job) instead of being skipped, and so does a chain of links
    that comes back to a page it has read.
    """
    headers = {"Accept": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            out = []
            for key, url in zip(batch["request_key"], batch["url"]):
                page, seen = 1, set()
                while url:
                    if url in seen:
                        raise PageReadError(f"{url} links back to itself")
                    seen.add(url)
                    status, resp_headers, body = transport(url, headers)
                    if not 200 <= status < 300:
                        raise PageReadError(f"{url} returned {status}")
                    out.append((key, url, page, status, body))
                    url = next_link(resp_headers) if follow_links else None
                    page += 1
            yield pd.DataFrame(out, columns=["request_key", "url", "page", "status", "body"])

    return requests.select("request_key", "url").mapInPandas(run, FETCH_SCHEMA)
