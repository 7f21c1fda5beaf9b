"""Page a catalog API in parallel, with retries and failover, and land what it returns.

The API does not say how many pages it has, so pages are requested in waves of growing size, each dealt
over many tasks. Every page is asked of the primary endpoint first and, if that fails, of the fallback.
After a wave only its small page table is looked at: the first page that ends the catalog, or fails on
both endpoints, settles the scan, and answers beyond it change nothing.

How a request is made is up to a transport. :class:`HttpTransport` talks to a live API; recorded answers
can stand in for one with :func:`replay_runs`, which runs the same scan over past extraction runs.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shelfwise.session import staged
from shelfwise.sources import sinks
from shelfwise.sources.api_replay import END, ERROR, FALLBACK, LAST, PRIMARY, RECORDS, unwrap

FIRST_WAVE, MOST_PAGES = 16, 4096
PAGES_PER_TASK = 4
RETRIED_STATUSES = (429, 500, 502, 503, 504)
PAGE_SCHEMA = "page_offset long, endpoint string, tries int, http_status int, error string, body string"


class ScanFailedError(RuntimeError):
    """A page failed on every endpoint; nothing was landed."""


@dataclass(frozen=True)
class Answer:
    """One try: a status and body, or an error if no response came. ``wait`` seconds before the next try; None: no more tries."""

    status: int | None
    body: str | None = None
    error: str | None = None
    wait: float | None = None


@dataclass(frozen=True)
class HttpTransport:
    """GET requests with ``limit`` and ``offset``; busy and broken servers are asked again after a growing pause."""

    urls: dict[str, str]
    timeout: float = 30
    retries: int = 2
    backoff: float = 0.8
    open_url: Callable = field(default=urllib.request.urlopen)

    @property
    def endpoints(self) -> list[str]:
        return [e for e in (PRIMARY, FALLBACK) if self.urls.get(e)]

    def get(self, endpoint: str, limit: int, offset: int, tries: int) -> Answer:
        """The answer to one more request, after ``tries`` earlier ones."""
        url = self.urls[endpoint]
        url += ("&" if "?" in url else "?") + urllib.parse.urlencode({"limit": limit, "offset": offset})
        pause = self.backoff * 2**tries if tries < self.retries else None
        try:
            with self.open_url(urllib.request.Request(url, headers={"Accept": "application/json"}), timeout=self.timeout) as response:
                return Answer(response.status, response.read().decode())
        except urllib.error.HTTPError as e:
            if e.code not in RETRIED_STATUSES:
                pause = None
            elif pause is not None and (e.headers.get("Retry-After") or "").isdigit():
                pause = float(e.headers["Retry-After"])
            return Answer(e.code, None, f"HTTP {e.code} {e.reason}", pause)
        except UnicodeDecodeError as e:
            return Answer(200, None, f"undecodable body: {e}")
        except OSError as e:  # no connection, no such host, timeout
            return Answer(None, None, repr(e), pause)


def _is_json(body: str | None) -> bool:
    def refuse(constant):
        raise ValueError(constant)

    try:
        json.loads(body, parse_constant=refuse)
        return True
    except (TypeError, ValueError, RecursionError):
        return False


def fetch_page(transport, limit: int, offset: int) -> tuple:
    """A row of ``PAGE_SCHEMA``: the first endpoint's good answer, or the last endpoint's failure."""
    row = (offset, None, 0, None, "no endpoint configured", None)
    for endpoint in transport.endpoints:
        tries = 0
        while True:
            answer = transport.get(endpoint, limit, offset, tries)
            tries += 1
            if answer.wait is None:
                break
            time.sleep(answer.wait)
        if answer.status == 200 and _is_json(answer.body):
            return offset, endpoint, tries, 200, None, answer.body
        row = (offset, endpoint, tries, answer.status, answer.error or "no JSON in the body", None)
    return row


class _Pages(InputPartition):
    def __init__(self, first: int, count: int):
        self.first, self.count = first, count


class CatalogPages(DataSource):
    """Spark source of API pages ``first_page`` up to ``first_page + pages``, ``pages_per_task`` in each task.

    Register a subclass with a ``transport``; :func:`pages_source` makes one.
    """

    transport: object = None

    @classmethod
    def name(cls) -> str:
        return "catalog_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _PageReader(self.transport, {k: int(self.options[k]) for k in ("limit", "first_page", "pages", "pages_per_task")})


class _PageReader(DataSourceReader):
    def __init__(self, transport, options: dict[str, int]):
        self.transport, self.options = transport, options

    def partitions(self) -> list[_Pages]:
        first, end, step = self.options["first_page"], self.options["first_page"] + self.options["pages"], self.options["pages_per_task"]
        return [_Pages(i, min(step, end - i)) for i in range(first, end, step)]

    def read(self, partition: _Pages) -> Iterator[tuple]:
        limit = self.options["limit"]
        for page in range(partition.first, partition.first + partition.count):
            yield fetch_page(self.transport, limit, page * limit)


def pages_source(transport) -> type[CatalogPages]:
    return type("CatalogPagesWithTransport", (CatalogPages,), {"transport": transport})


def _with_outcome(pages: DataFrame) -> DataFrame:
    """Adds the page's records and whether the scan goes on after it, ends with or before it, or fails."""
    found = unwrap(pages)
    ok = F.coalesce((F.col("http_status") == 200) & F.col("json_ok"), F.lit(False))
    n = F.when(ok, F.coalesce(F.size("records"), F.lit(0))).otherwise(0)
    end = (F.col("endpoint") == FALLBACK) & F.coalesce(F.col("http_status") == 400, F.lit(False))
    outcome = F.when(end, END).when(~ok, ERROR).when(F.col("data_null") | (n == 0), END).when(n < F.col("page_limit"), LAST).otherwise(RECORDS)
    return found.withColumns({"outcome": outcome, "n_records": n}).drop("body", "json_ok", "data_null")


def scan_runs(runs: DataFrame, fetch: Callable[[DataFrame, int, int], DataFrame], first_wave: int = FIRST_WAVE,
              most_pages: int = MOST_PAGES) -> tuple[DataFrame, DataFrame]:
    """Scan every run of ``runs(run_id, page_limit)`` from offset 0 until it ends or fails.

    ``fetch(open_runs, first_page, pages)`` returns ``run_id, page_limit`` and ``PAGE_SCHEMA`` for these
    pages of each open run. Returns the kept records (``run_id, seq, page_offset, endpoint, tries,
    record``) of runs that ended, and the failed runs (``run_id, page_offset, endpoint, http_status,
    error``). Each wave is written to the shared folder, so no page is requested again later on.
    """
    open_runs, waves, first, pages = runs, None, 0, first_wave
    while not open_runs.isEmpty():
        wave = staged(_with_outcome(fetch(open_runs, first, pages)), "api-wave")
        waves = wave if waves is None else waves.unionByName(wave)
        settled = wave.where(F.col("outcome") != RECORDS).select("run_id").distinct()
        open_runs = staged(open_runs.join(settled, "run_id", "left_anti"), "api-open-runs")
        first, pages = first + pages, min(2 * pages, most_pages)
    if waves is None:
        waves = _with_outcome(fetch(runs, 0, 1))
    answers = waves.select("run_id", "page_offset", "outcome", "n_records", "endpoint", "http_status", "error")
    stops = answers.where(F.col("outcome") != RECORDS).groupBy("run_id").agg(F.min(F.struct(
        "page_offset", "outcome", "endpoint", "http_status", "error")).alias("stop"))
    ended = answers.join(stops.where(F.col("stop.outcome") != ERROR), "run_id").where(F.col("page_offset") <= F.col("stop.page_offset"))
    before = Window.partitionBy("run_id").orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    places = ended.select("run_id", "page_offset", F.coalesce(F.sum("n_records").over(before), F.lit(0)).alias("first_seq"))
    kept = waves.join(places, ["run_id", "page_offset"]).select(
        "run_id", "first_seq", "page_offset", "endpoint", "tries", F.posexplode("records").alias("pos", "record")).select(
        "run_id", (F.col("first_seq") + F.col("pos")).alias("seq"), "page_offset", "endpoint", "tries", "record")
    return kept, stops.where(F.col("stop.outcome") == ERROR).select("run_id", "stop.page_offset", "stop.endpoint", "stop.http_status", "stop.error")


def scan_catalog(spark: SparkSession, transport, load_date: dt.date, root: str, limit: int = 100,
                 pages_per_task: int = PAGES_PER_TASK, first_wave: int = FIRST_WAVE) -> DataFrame:
    """Read the whole catalog once and land it as one batch under ``root``; returns the landed lines.

    Raises :class:`ScanFailedError` with the last error, and lands nothing, if a page that the scan
    needs fails on every endpoint. An empty catalog lands an empty file.
    """
    started = dt.datetime.now(dt.timezone.utc)
    spark.dataSource.register(pages_source(transport))

    def fetch(open_runs: DataFrame, first: int, pages: int) -> DataFrame:
        read = spark.read.format("catalog_pages").options(limit=limit, first_page=first, pages=pages, pages_per_task=pages_per_task)
        return read.load().select(F.lit(0).cast("long").alias("run_id"), F.lit(limit).alias("page_limit"), "*")

    run = spark.range(1).select(F.col("id").alias("run_id"), F.lit(limit).alias("page_limit"))
    kept, failed = scan_runs(run, fetch, first_wave)
    if failure := failed.first():
        raise ScanFailedError(f"offset {failure['page_offset']} on {failure['endpoint']}: {failure['error']}")
    batch = run.select("run_id", F.lit(load_date).alias("load_date"), F.lit(started).alias("batch_time"))
    return sinks.land_runs(spark, kept, batch, root)


@dataclass(frozen=True)
class RecordedTransport:
    """Answers a page's requests with its recorded tries, in order; the last one counts."""

    recorded: dict[str, list[dict]]
    endpoints: tuple[str, ...] = (PRIMARY, FALLBACK)

    def get(self, endpoint: str, limit: int, offset: int, tries: int) -> Answer:
        answers = self.recorded.get(endpoint, [])
        if not answers:
            return Answer(None, None, "no answer")
        a = answers[tries]
        error = a["error"] or (None if a["http_status"] == 200 else f"HTTP {a['http_status']}")
        return Answer(a["http_status"], a["body"], error, 0 if tries + 1 < len(answers) else None)


def _replay(batches):
    import pyarrow as pa

    for batch in batches:
        rows = []
        for run_id, limit, offset, recorded in zip(*(batch.column(c).to_pylist() for c in ("run_id", "page_limit", "page_offset", "recorded"))):
            by_endpoint: dict[str, list[dict]] = {}
            for answer in sorted(recorded or [], key=lambda a: a["attempt"]):
                by_endpoint.setdefault(answer["endpoint"], []).append(answer)
            rows.append((run_id, limit, *fetch_page(RecordedTransport(by_endpoint), limit, offset)))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string()]
        names = ["run_id", "page_limit", "page_offset", "endpoint", "tries", "http_status", "error", "body"]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def replay_runs(responses: DataFrame, first_wave: int = FIRST_WAVE) -> tuple[DataFrame, DataFrame]:
    """:func:`scan_runs` over recorded runs: their answers stand in for the API, a page's tries at a time."""
    runs = responses.groupBy("run_id").agg(F.max("page_limit").alias("page_limit"))

    def fetch(open_runs: DataFrame, first: int, pages: int) -> DataFrame:
        page = F.explode(F.sequence(F.lit(first), F.lit(first + pages - 1))).alias("page")
        requests = open_runs.select("run_id", "page_limit", page).select(
            "run_id", "page_limit", (F.col("page").cast("long") * F.col("page_limit")).alias("page_offset"))
        recorded = responses.groupBy("run_id", "page_offset").agg(F.collect_list(
            F.struct("endpoint", "attempt", "http_status", "error", "body")).alias("recorded"))
        return requests.join(recorded, ["run_id", "page_offset"], "left").mapInArrow(_replay, "run_id long, page_limit int, " + PAGE_SCHEMA)

    return scan_runs(runs, fetch, first_wave)
