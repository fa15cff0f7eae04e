"""Drop parsing, validation, last-file-wins and the listings load against
the plain-Python statement of the rules, on the regular and odd tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from hourloom import jobs
from hourloom.schemas import DROP_FILES
from hourloom.sources import drops
from tests import bruteforce as bf
from tests.tables import rows

RUN_TS = dt.datetime(2026, 3, 3)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _drops(base):
    return [(r["file_name"], r["arrived_at"], r["content"]) for r in rows(base, "drop_files")]


def test_validate_listing_drops(spark, base):
    got = {(r.file_name, r.arrived_at): (r.data_rows, r.accepted, r.reason) for r in jobs.validate_listing_drops(spark, base).collect()}
    want = {}
    for fn, at, text in _drops(base):
        n, reason, _ = bf.file_verdict(text)
        want[(fn, at)] = (n, reason is None, reason)
    assert got == want


def test_read_listing_drops(spark, base):
    got = collections.Counter(tuple(r) for r in jobs.read_listing_drops(spark, base).collect())
    want = collections.Counter()
    for fn, at, text in _drops(base):
        n, reason, typed = bf.file_verdict(text)
        if typed is None and reason != "empty_file":
            continue
        for line_no, _raw, vals, _e, _b in typed or []:
            want[(fn, at, line_no, *[vals[c] for c in bf.COLS])] += 1
    assert got == want


def test_rejected_drop_rows(spark, base):
    got = sorted(tuple(r) for r in jobs.rejected_drop_rows(spark, base).collect())
    want = []
    for fn, at, text in _drops(base):
        n, reason, typed = bf.file_verdict(text)
        if reason is None or reason == "empty_file":
            continue
        header, recs = bf.split_file(text)
        if typed is None:
            want += [(fn, at, ln, raw, "missing_column") for ln, raw, _f in recs]
            continue
        ids = collections.Counter(v["listing_id"] for _ln, _raw, v, _e, _b in typed)
        for ln, raw, vals, empty, bad in typed:
            problem = "empty_field" if empty else "bad_value" if bad else "repeated_key" if ids[vals["listing_id"]] > 1 else "file_rejected"
            want.append((fn, at, ln, raw, problem))
    assert got == sorted(want)


def test_last_file_wins(spark, base):
    got = {r.listing_id: tuple(r) for r in jobs.last_file_wins(spark, base).collect()}
    want = {lid: (*[v[c] for c in bf.COLS], fn, at) for lid, (v, fn, at) in bf.winners(_drops(base)).items()}
    assert got == want


def test_load_listing_drops(spark, base):
    got = {r.listing_id: r.asDict() for r in jobs.load_listing_drops(spark, base, RUN_TS.replace(tzinfo=dt.timezone.utc)).collect()}
    want = bf.load_listings(rows(base, "vehicle_listings"), _drops(base), RUN_TS)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_check_unique(spark, base):
    got = {r.listing_id: (r.n_records, r.n_files) for r in jobs.check_unique(spark, base).collect()}
    counts = collections.Counter()
    files = collections.defaultdict(set)
    for fn, at, text in _drops(base):
        n, reason, typed = bf.file_verdict(text)
        for _ln, _raw, vals, _e, _b in typed or []:
            if vals["listing_id"] is not None:
                counts[vals["listing_id"]] += 1
                files[vals["listing_id"]].add((fn, at))
    want = {k: (c, len(files[k])) for k, c in counts.items() if c > 1}
    assert got == want


def test_load_counts_rows_submitted(spark, base):
    got = {(r.source, r.name, r.at): (r.accepted, r.rows_submitted) for r in jobs.load_counts(spark, base).collect() if r.source == "drop"}
    want = {}
    for fn, at, text in _drops(base):
        n, reason, _ = bf.file_verdict(text)
        want[("drop", fn, at)] = (reason is None, n if reason is None else 0)
    assert got == want


def test_the_rules_for_a_file_run_once(spark):
    files = spark.createDataFrame([("a.csv", None, "x")], DROP_FILES).repartition(1)
    plan = drops.parse_drops(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_distinct(") == 1
