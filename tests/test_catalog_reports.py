"""Catalog reports against plain Python over the same normalized records."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfwise.functions.text import canonical_status
from shelfwise.operators import history
from shelfwise.plans import jobs

FIELDS = ("title", "status", "last_chapter", "year", "tags", "updated_at")


def _low(*values):
    """A sort key in which nulls come first."""
    return tuple((v is not None, v) for v in values)


def _values(row):
    return tuple(row[f] for f in FIELDS)


class Catalog:
    """Normalized records, and the one kept per id and load date."""

    def __init__(self, spark, source):
        self.records = jobs.normalized(spark, source, keep=("tag_list",)).collect()
        self.snap = {}
        for r in sorted(self.records, key=lambda r: _low(r.batch_time, r.updated_at, r.path, r.line_no)):
            self.snap[r.load_date, r.record_id] = r
        self.days = sorted({d for d, _ in self.snap})
        self.by_id = defaultdict(list)
        for (_, i), r in sorted(self.snap.items()):
            self.by_id[i].append(r)
        self.ids = {d: {i for day, i in self.snap if day == d} for d in self.days}
        self.copies = defaultdict(list)
        for r in self.records:
            self.copies[r.load_date, r.record_id].append(r)
        self.files = [tuple(r) for r in jobs.table(spark, source, "raw_files").selectExpr(
            "path", "size_bytes", "cast(modified_at as timestamp_ntz)").collect()]
        self.ods = jobs.table(spark, source, "ods_prior").select("load_date", "record_id").collect()

    def pairs(self):
        """Consecutive appearances of each record."""
        return [(a, b) for rows in self.by_id.values() for a, b in zip(rows, rows[1:])]

    def batches(self):
        """Batch files: load date, batch time (or None), size, arrival."""
        for path, size, arrived in self.files:
            found = re.fullmatch(r"raw/catalog/load_date=(\d{4}-\d\d-\d\d)/(?![_.])([^/]*)\.jsonl", path)
            if found:
                stamp = re.match(r"catalog_(\d{8}_\d{6})_", found[2])
                yield dt.date.fromisoformat(found[1]), stamp and dt.datetime.strptime(stamp[1], "%Y%m%d_%H%M%S"), size, arrived

    # --- history

    def status_transitions(self):
        return [(a.record_id, a.load_date, b.load_date, a.status, b.status) for a, b in self.pairs() if a.status != b.status]

    def catalog_diff_daily(self):
        for p, d in zip(self.days, self.days[1:]):
            both = self.ids[p] & self.ids[d]
            changed = sum(_values(self.snap[p, i]) != _values(self.snap[d, i]) for i in both)
            yield d, p, len(self.ids[d] - both), len(self.ids[p] - both), changed, len(both) - changed

    def record_history_scd2(self):
        for i, rows in self.by_id.items():
            versions = []
            for r in rows:
                at = self.days.index(r.load_date)
                if versions and versions[-1][1] == at - 1 and versions[-1][2] == _values(r):
                    versions[-1][1] = at
                else:
                    versions.append([at, at, _values(r)])
            for a, b, values in versions:
                yield i, self.days[a], self.days[b], *values, b == len(self.days) - 1

    def first_last_seen(self):
        return [(i, r[0].load_date, r[-1].load_date, len(r), len({x.title for x in r} - {None})) for i, r in self.by_id.items()]

    def disappeared_records(self):
        return [(i, r[-1].load_date, r[-1].status, r[-1].title) for i, r in self.by_id.items() if r[-1].load_date != self.days[-1]]

    def updated_at_regressions(self):
        return [(b.record_id, b.load_date, a.load_date, a.updated_at, b.updated_at) for a, b in self.pairs()
                if a.updated_at and b.updated_at and b.updated_at < a.updated_at]

    def update_lag(self):
        lags = defaultdict(list)
        for rows in self.by_id.values():
            for a, b in zip([None, *rows], rows):
                if b.updated_at and (a.updated_at != b.updated_at if a else b.load_date != self.days[0]):
                    lags[b.load_date].append(b.batch_time and int((b.batch_time - b.updated_at).total_seconds() // 1))
        for d, all_lags in lags.items():
            known = [x for x in all_lags if x is not None]
            yield d, len(all_lags), min(known, default=None), max(known, default=None), round(sum(known) / len(known), 3) if known else None

    def daily_growth(self):
        seen, before = set(), None
        for d in self.days:
            new = self.ids[d] - seen
            seen |= new
            yield d, len(self.ids[d]), None if before is None else len(self.ids[d]) - before, len(new), len(seen)
            before = len(self.ids[d])

    # --- tags

    def record_tags(self):
        return [(d, i, n + 1, tag) for (d, i), r in self.snap.items() for n, tag in enumerate(r.tag_list or [])]

    def tag_counts_daily(self):
        held, times = Counter(), Counter()
        for (d, _), r in self.snap.items():
            times.update((d, tag) for tag in r.tag_list or [])
            held.update((d, tag) for tag in set(r.tag_list or []))
        return [(*key, n, times[key]) for key, n in held.items()]

    def tag_cooccurrence(self):
        return [(a, b, n) for (a, b), n in Counter(p for r in self.snap.values() for p in combinations(sorted(set(r.tag_list or [])), 2)).items()]

    def top_tags_per_status(self):
        held = defaultdict(Counter)
        for (d, _), r in self.snap.items():
            held[d, r.status].update(set(r.tag_list or []))
        for key, counts in held.items():
            for rank, (tag, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5]):
                yield *key, rank + 1, tag, n

    # --- quality

    def duplicate_ids_report(self):
        for key, rows in self.copies.items():
            times = [r.batch_time for r in rows if r.batch_time]
            if len(rows) > 1:
                yield *key, len(rows), len({r.path for r in rows}), len(set(map(_values, rows))), min(times, default=None), max(times, default=None)

    def conflicting_duplicates(self):
        for key, rows in self.copies.items():
            if differ := [f for f in FIELDS if len({r[f] for r in rows}) > 1]:
                yield *key, differ, len(rows)

    def null_rate_scorecard(self):
        for d in {r.load_date for r in self.records}:
            rows = [r for r in self.records if r.load_date == d]
            yield d, len(rows), *(round(sum(r[f] is None for r in rows) / len(rows), 3) for f in FIELDS)

    def status_spelling_audit(self):
        counts = Counter(r.status for r in self.records)
        plain = {s: None if s is None else s.strip().lower() for s in counts}
        return [(s, plain[s], n, sum(p == plain[s] for p in plain.values())) for s, n in counts.items()]

    def raw_vs_ods_reconciliation(self):
        raw, ods = defaultdict(list), defaultdict(list)
        for rows, by_day in ((self.records, raw), (self.ods, ods)):
            for r in rows:
                by_day[r.load_date].append(r.record_id)
        for d in {*raw, *ods}:
            a, b = set(raw[d]), set(ods[d])
            yield d, len(raw[d]), len(a), len(ods[d]), len(b), len(a - b), len(b - a)

    # --- landing zone

    def batch_inventory(self):
        days = defaultdict(list)
        for d, when, size, _ in self.batches():
            if when:
                days[d].append((when, size))
        for d, found in days.items():
            times = {t for t, _ in found}
            yield d, len(times), len(found), sum(s == 0 for _, s in found), min(times), max(times), sum((t.date() - d).days >= 2 for t in times)

    def stream_arrival_lag(self):
        days = defaultdict(list)
        for d, when, _, arrived in self.batches():
            midnight = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
            days[d].append((int((arrived - midnight).total_seconds() // 1), when and int((arrived - when).total_seconds() // 1)))
        for d, lags in days.items():
            yield d, len(lags), max(a for a, _ in lags), max((b for _, b in lags if b is not None), default=None)


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def catalog(spark, source):
    return Catalog(spark, source)


def _rows(rows):
    def plain(v):
        return round(v, 3) if isinstance(v, float) else v

    return sorted((tuple(map(plain, r)) for r in rows), key=lambda r: tuple((v is not None, str(v)) for v in r))


@pytest.mark.parametrize("name", [n for n in vars(Catalog) if n not in ("pairs", "batches") and not n.startswith("_")])
def test_report(spark, source, catalog, name):
    want = _rows(getattr(catalog, name)())
    assert want
    assert _rows(getattr(jobs, name)(spark, source).collect()) == want


def test_ongoing_titles_without_recent_updates_are_stale(spark):
    last, day = dt.date(2024, 3, 30), dt.datetime
    rows = [("a", "ongoing", day(2023, 12, 31, 23), last), ("b", "ongoing", day(2023, 12, 30, 1), last), ("c", "\u00a0OnGoing ", None, last),
            ("d", "completed", None, last), ("e", None, None, last), ("f", "ongoing", None, dt.date(2024, 3, 29))]
    snap = spark.createDataFrame(rows, "record_id string, status string, updated_at timestamp_ntz, load_date date")
    assert _rows(history.stale_records(snap, canonical_status).collect()) == [
        ("b", "ongoing", day(2023, 12, 30, 1), 91), ("c", "\u00a0OnGoing ", None, None)]


def test_status_classifier_beats_the_required_accuracy(spark, source, catalog):
    def label(r):
        found = (r.status or "").strip().lower()
        return found if found in ("ongoing", "completed", "hiatus", "cancelled") else None

    found = {r.record_id: r.predicted_status for r in jobs.status_classifier(spark, source).collect()}
    truth = {i: label(catalog.snap[catalog.days[-1], i]) for i in found}
    assert found and all(truth.values())
    assert sum(found[i] == truth[i] for i in found) >= 0.7 * len(found)
