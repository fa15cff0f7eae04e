"""Load cycles, refreshes and comparisons between fact builds, checked
against plain-Python results and against each other."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import pytest

from hourloom import jobs
from hourloom.plans import cycles, models
from hourloom.session import work_root
from tests import bruteforce as bf
from tests.tables import rows

RUN_TS = dt.datetime(2026, 3, 3)
Q8 = decimal.Decimal("0.00000001")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _drops(base):
    return [(r["file_name"], r["arrived_at"], r["content"]) for r in rows(base, "drop_files")]


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def _groups(table):
    g = collections.defaultdict(list)
    for r in table.values():
        g[(r["location"], _hour(r["listing_ts"]))].append(r["price_sek"])
    return g


def _mean(prices):
    return (sum(prices) / decimal.Decimal(len(prices))).quantize(Q8, rounding=decimal.ROUND_HALF_UP)


def test_full_cycle_fact_equals_fact_over_loaded_tables(spark, base):
    fact = jobs.hourly_full_cycle(spark, base)
    table = bf.load_listings(rows(base, "vehicle_listings"), _drops(base), RUN_TS)
    groups = _groups(table)
    got = {(r.location, r.ts_hour): (r.listings_cnt, r.avg_price_sek) for r in fact.collect()}
    assert got == {k: (len(v), _mean(v)) for k, v in groups.items()}
    assert sum(c for c, _ in got.values()) == len(table)


def test_incremental_refresh_equals_full_cycle(spark, base):
    inc = jobs.incremental_fact_refresh(spark, base)
    full = jobs.hourly_full_cycle(spark, base)
    assert inc.count() == full.count()
    assert cycles.rows_differing(inc, full, ["location", "ts_hour"]).count() == 0


def test_replay_changes_nothing(spark, base):
    out = {r.table_name: r for r in jobs.replay_idempotence(spark, base).collect()}
    assert set(out) == {"vehicle_listings", "weather_hourly"}
    for r in out.values():
        assert r.rows_differing == 0 and r.rows_a == r.rows_b


def test_raw_only_cycle_counts(spark, base):
    out = {r.table_name: r for r in jobs.raw_only_cycle(spark, base).collect()}
    drops = _drops(base)
    verdicts = [bf.file_verdict(text) for _fn, _at, text in drops]
    table = bf.load_listings(rows(base, "vehicle_listings"), drops, RUN_TS)
    vl = out["vehicle_listings"]
    assert vl.rows_submitted == sum(n for n, reason, _ in verdicts if reason is None)
    assert vl.inputs_rejected == sum(1 for _n, reason, _ in verdicts if reason is not None)
    assert vl.rows_after == len(table)
    seen = {}
    for r in rows(base, "weather_payloads"):
        seen.setdefault(r["fetch_id"], r)
    verdicts_w = [bf.payload_verdict(r["status"], r["body"]) for r in seen.values()]
    wh = out["weather_hourly"]
    assert wh.rows_submitted == sum(h for reason, h, _m, _x in verdicts_w if reason is None)
    assert wh.inputs_rejected == sum(1 for reason, *_ in verdicts_w if reason is not None)


def test_fact_diff_between_builds(spark, base):
    got = {(r.location, r.ts_hour): r for r in jobs.fact_diff_between_builds(spark, base).collect()}
    before = _groups({r["listing_id"]: r for r in rows(base, "vehicle_listings")})
    after = _groups(bf.load_listings(rows(base, "vehicle_listings"), _drops(base), RUN_TS))
    weather_before = {(r["location"], r["ts_hour"]): r for r in rows(base, "weather_hourly")}
    for k in set(before) - set(after):
        assert got[k].change == "removed"
    for k in set(after) - set(before):
        assert got[k].change == "added"
    for k in set(before) & set(after):
        if (len(before[k]), _mean(before[k])) != (len(after[k]), _mean(after[k])):
            assert got[k].change == "changed"
    assert all(r.change in ("added", "removed", "changed") for r in got.values())
    for k, r in got.items():
        if r.change == "removed":
            assert r.listings_cnt_b is None and r.listings_cnt_a == len(before[k])
            w = weather_before.get(k)
            assert r.temperature_2m_a == (w["temperature_2m"] if w else None)


def test_groups_touched_by_drops(spark, base):
    got = {(r.location, r.ts_hour): (r.cnt_before, r.cnt_after, r.avg_before, r.avg_after) for r in jobs.fact_groups_touched_by_drops(spark, base).collect()}
    stored = {r["listing_id"]: r for r in rows(base, "vehicle_listings")}
    win = bf.winners(_drops(base))
    touched = set()
    for lid, (vals, _fn, _at) in win.items():
        touched.add((vals["location"], _hour(vals["listing_ts"])))
        if lid in stored:
            touched.add((stored[lid]["location"], _hour(stored[lid]["listing_ts"])))
    before = _groups(stored)
    after = _groups(bf.load_listings(rows(base, "vehicle_listings"), _drops(base), RUN_TS))
    want = {}
    for k in touched:
        b, a = before.get(k, []), after.get(k, [])
        want[k] = (len(b), len(a), _mean(b) if b else None, _mean(a) if a else None)
    assert got == want


def test_groups_touched_reads_stored_listings_twice_only(spark, sf001, capsys):
    jobs.fact_groups_touched_by_drops(spark, sf001).explain()
    assert capsys.readouterr().out.count("vehicle_listings.parquet") == 2


def test_load_counts_new_keys(spark, base):
    got = {(r.name, r.at): r.new_keys for r in jobs.load_counts(spark, base).collect() if r.source == "drop"}
    stored = {r["listing_id"] for r in rows(base, "vehicle_listings")}
    accepted = []
    for fn, at, text in _drops(base):
        n, reason, typed = bf.file_verdict(text)
        if reason is None:
            accepted.append((fn, at, typed))
    seen = set(stored)
    want = {(fn, at): 0 for fn, at, _t in _drops(base)}
    for fn, at, typed in sorted(accepted, key=lambda x: (x[0].encode(), x[1])):
        for _ln, _raw, v, _e, _b in typed:
            if v["listing_id"] not in seen:
                want[(fn, at)] += 1
                seen.add(v["listing_id"])
    assert got == want


def test_daily_partitions_prune_by_day(spark, base):
    out = {r.fact_date: r for r in jobs.fact_daily_partitions(spark, base).collect()}
    fact = models.hourly_fact(jobs.tables.listings(spark, base), jobs.tables.weather(spark, base)).collect()
    per_day = collections.Counter(r.ts_hour.date() for r in fact)
    assert {d: r.fact_rows for d, r in out.items()} == dict(per_day)
    assert sum(r.listings for r in out.values()) == len(rows(base, "vehicle_listings"))


def test_checked_rebuild_blocks_on_failed_test(spark, base):
    from hourloom.operators.quality import QualityCheckFailed
    from hourloom.plans.cycles import run_store

    listings = jobs.tables.listings(spark, base)
    doubled = listings.unionByName(listings.limit(1))
    store = run_store(spark, work_root(spark), "blocked")
    with pytest.raises(QualityCheckFailed):
        cycles.checked_rebuild(store, doubled, jobs.tables.weather(spark, base))
    assert not store.exists("fact_listings_weather_hourly")
    assert store.exists("test_failures__unique_stg_vehicle_listings_listing_id")


def test_failed_weather_load_leaves_listings_load_done(spark, sf001):
    from hourloom.plans.cycles import LoadFailed, load_both, run_store

    store = run_store(spark, work_root(spark), "independent")
    broken = jobs.tables.payloads(spark, sf001).drop("body")
    with pytest.raises(LoadFailed):
        load_both(store, jobs.tables.drop_files(spark, sf001), broken, jobs.tables.listings(spark, sf001), jobs.tables.weather(spark, sf001), RUN_TS)
    assert store.exists("vehicle_listings__changes")
    assert not store.exists("weather_hourly__changes")


def test_successive_cycles_log_every_change(spark, base):
    """Each day's loads on what the day before left; the log against the fact
    after each day, computed row by row."""
    listings = {r["listing_id"]: r for r in rows(base, "vehicle_listings")}
    days = {a.date() for _n, a, _t in _drops(base)} | {r["requested_at"].date() for r in rows(base, "weather_payloads")}
    log = collections.defaultdict(dict)
    for r in jobs.successive_full_cycles(spark, base).collect():
        log[r.run_ts.date()][(r.location, r.ts_hour)] = (r.change, r.listings_cnt, r.avg_price_sek)
    assert set(log) <= {d + dt.timedelta(days=1) for d in days}
    for day in sorted(days):
        before = _groups(listings)
        listings = bf.load_listings(listings.values(), [d for d in _drops(base) if d[1].date() == day], RUN_TS)
        after, changes = _groups(listings), log[day + dt.timedelta(days=1)]
        for key in before.keys() | after.keys():
            old, new = ((len(g[key]), _mean(g[key])) if key in g else None for g in (before, after))
            if old is None:
                assert changes[key] == ("added", *new)
            elif new is None:
                assert changes[key] == ("removed", None, None)
            elif old != new:
                assert changes[key] == ("changed", *new)
            elif key in changes:  # only its weather changed
                assert changes[key] == ("changed", *new)
        assert changes.keys() <= before.keys() | after.keys()
