"""The open-data API as a partitioned Spark source.

The register is read in ordered pages: the source plans one input partition per page
(offset, limit) and executors fetch pages in parallel, so no single process pulls the whole
extract. Two page fetchers exist:

* ``socrata``: an HTTP(S) resource URL paged with ``$limit``, ``$offset`` and ``$order``. The
  caller passes the application token and login as options. Failed pages are fetched again.
* ``archive``: a Parquet log of earlier fetch runs (``batch_id``, ``offset_no``, ``payload``),
  replayed in (batch_id, offset_no) order. Each page reads only the row groups of its range.

Rows are ``page, position, batch_id, offset_no, record``: ``position`` is the record's place in
the register order and ``record`` the record's JSON text as sent.
"""

from __future__ import annotations

import base64
import json
import re
import sys
import time
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "case_register_api"
SCHEMA = "page long, position long, batch_id long, offset_no long, record string"


class PagePartition(InputPartition):
    def __init__(self, page: int, offset: int, limit: int):
        super().__init__(page)
        self.page, self.offset, self.limit = page, offset, limit


def _get(url: str, options: dict) -> str:
    """The body of a response; a busy server, a lost connection or a cut body is tried again after a growing wait."""
    headers = {"Accept": "application/json"}
    if options.get("app_token"):
        headers["X-App-Token"] = options["app_token"]
    if options.get("username"):
        login = f"{options['username']}:{options.get('password', '')}".encode()
        headers["Authorization"] = f"Basic {base64.b64encode(login).decode()}"
    attempts = int(options.get("attempts", "5"))
    for attempt in range(1, attempts + 1):
        try:
            with urlopen(Request(url, headers=headers), timeout=float(options.get("timeout", "60"))) as response:
                return response.read().decode("utf-8")
        except (OSError, HTTPException) as exc:
            refused = isinstance(exc, HTTPError) and exc.code < 500 and exc.code not in (408, 429)
            if refused or attempt == attempts:
                raise
            time.sleep(float(options.get("wait", "1")) * 2 ** (attempt - 1))


def split_records(body: str) -> list[str]:
    """The elements of a JSON array, each with the text it was sent with."""
    space, decode = re.compile(r"[ \t\r\n]*"), json.JSONDecoder().raw_decode
    skip = lambda at: space.match(body, at).end()
    at = skip(0)
    if body[at:at + 1] != "[":
        raise ValueError("the register did not send a JSON array")
    records, at = [], skip(at + 1)
    while body[at:at + 1] != "]":
        _, end = decode(body, at)
        records.append(body[at:end])
        at = skip(end)
        if body[at:at + 1] == ",":
            at = skip(at + 1)
        elif body[at:at + 1] != "]":
            raise ValueError("the register sent a damaged JSON array")
    return records


def fetch_socrata(options: dict, offset: int, limit: int) -> list[tuple[int, int, str]]:
    page = {"$limit": str(limit), "$offset": str(offset), "$order": options.get("order", ":id")}
    records = split_records(_get(f"{options['url']}?{urlencode(page)}", options))
    return [(int(options.get("batch_id", "0")), offset + i, r) for i, r in enumerate(records)]


def fetch_archive(options: dict, offset: int, limit: int) -> list[tuple[int, int, str]]:
    """Records [offset, offset + limit) of an archived fetch log, in (batch_id, offset_no) order.

    ``batches`` (JSON) lists [batch_id, first position, size] per fetch run, so a page maps to
    one offset_no range per run it overlaps and is read with Parquet range filters.
    """
    import pyarrow.dataset as ds

    dataset = ds.dataset(options["path"], format="parquet")
    out: list[tuple[int, int, str]] = []
    end = offset + limit
    for batch_id, first, size in json.loads(options["batches"]):
        lo, hi = max(offset, first), min(end, first + size)
        if lo >= hi:
            continue
        f = ((ds.field("batch_id") == batch_id) & (ds.field("offset_no") >= lo - first)
             & (ds.field("offset_no") < hi - first))
        table = dataset.to_table(columns=["batch_id", "offset_no", "payload"], filter=f).sort_by("offset_no")
        for b, o, p in zip(*(table.column(c).to_pylist() for c in ["batch_id", "offset_no", "payload"])):
            out.append((b, o, p))
    return out


FETCHERS = {"socrata": fetch_socrata, "archive": fetch_archive}


class RegisterReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        first = int(self.options.get("first_page", "0"))
        pages = int(self.options["pages"])
        size = int(self.options["page_size"])
        return [PagePartition(p, p * size, size) for p in range(first, first + pages)]

    def read(self, partition: PagePartition):
        fetch = FETCHERS[self.options.get("kind", "socrata")]
        for i, (batch, offset_no, record) in enumerate(fetch(self.options, partition.offset, partition.limit)):
            yield (partition.page, partition.offset + i, batch, offset_no, record)


class RegisterSource(DataSource):
    """``spark.read.format("case_register_api")`` with options kind, pages, page_size and the fetcher's own."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return RegisterReader(dict(self.options))


def register(spark) -> None:
    """Register the source; its code is shipped to the Python workers with it.

    Pickling this module by value means executors need no installed copy of the package to
    run the page reader.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RegisterSource)


def read_pages(spark, first_page: int, pages: int, page_size: int, **options):
    """Pages [first_page, first_page + pages) of the register, one Spark partition per page."""
    register(spark)
    opts = {k: str(v) for k, v in options.items()}
    return (spark.read.format(SOURCE_NAME)
            .option("first_page", str(first_page)).option("pages", str(pages))
            .option("page_size", str(page_size)).options(**opts).load())


def archive_batches(log) -> str:
    """[batch_id, first position, size] per fetch run of an archived log, as JSON.

    One row per fetch run reaches the driver (the runs are few); the positions follow from
    the cumulative run sizes.
    """
    from pyspark.sql import functions as F

    sizes = log.groupBy("batch_id").agg(F.count("*").alias("n")).orderBy("batch_id").collect()
    out, start = [], 0
    for r in sizes:
        out.append([int(r["batch_id"]), start, int(r["n"])])
        start += int(r["n"])
    return json.dumps(out)
