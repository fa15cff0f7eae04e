"""Weather validation, flattening, the weather load, revisions and forecast
errors against the plain-Python statement of the rules."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import pytest

from hourloom import jobs
from tests import bruteforce as bf
from tests.tables import rows

RUN_TS = dt.datetime(2026, 3, 3)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _distinct(base):
    seen = {}
    for r in rows(base, "weather_payloads"):
        seen.setdefault(r["fetch_id"], r)
    return seen


def test_validate_weather_payloads(spark, base):
    got = {r.fetch_id: (r.location, r.status, r.accepted, r.reason, r.hours, r.missing_measures) for r in jobs.validate_weather_payloads(spark, base).collect()}
    want = {}
    for fid, r in _distinct(base).items():
        reason, hours, missing, _h = bf.payload_verdict(r["status"], r["body"])
        want[fid] = (r["location"], r["status"], reason is None, reason, hours, missing)
    assert got == want


def test_flatten_weather_payloads(spark, base):
    got = collections.Counter(tuple(r) for r in jobs.flatten_weather_payloads(spark, base).collect())
    want = collections.Counter(
        (r["fetch_id"], r["requested_at"], r["location"], r["ts_hour"], *[r[m] for m in bf.MEASURES]) for r in bf.flatten(rows(base, "weather_payloads"))
    )
    assert got == want


def test_load_weather_payloads(spark, base):
    got = {(r.location, r.ts_hour): tuple(r) for r in jobs.load_weather_payloads(spark, base, RUN_TS.replace(tzinfo=dt.timezone.utc)).collect()}
    table = {(r["location"], r["ts_hour"]): tuple(r.values()) for r in rows(base, "weather_hourly")}
    flat = sorted(bf.flatten(rows(base, "weather_payloads")), key=lambda r: (r["requested_at"], r["fetch_id"]))
    for r in flat:
        table[(r["location"], r["ts_hour"])] = (r["location"], r["ts_hour"], *[r[m] for m in bf.MEASURES], RUN_TS)
    assert got == table


def test_weather_revisions(spark, base):
    got = {(r.location, r.ts_hour): tuple(r)[2:] for r in jobs.weather_revisions(spark, base).collect()}
    versions = collections.defaultdict(list)
    for r in bf.flatten(rows(base, "weather_payloads")):
        versions[(r["location"], r["ts_hour"])].append(r)
    want = {}
    for k, vs in versions.items():
        if len(vs) < 2:
            continue
        vs.sort(key=lambda r: (r["requested_at"], r["fetch_id"]))
        changes = sum(1 for a, b in zip(vs, vs[1:]) if any(a[m] != b[m] for m in bf.MEASURES))
        steps = [abs(a["temperature_2m"] - b["temperature_2m"]) for a, b in zip(vs, vs[1:]) if a["temperature_2m"] is not None and b["temperature_2m"] is not None]
        want[k] = (len(vs), vs[0]["temperature_2m"], vs[-1]["temperature_2m"], changes, max(steps) if steps else None)
    assert got == want


def test_forecast_error(spark, base):
    got = {r.lead_hours: (r.pairs, r.mean_abs_error, r.max_abs_error) for r in jobs.forecast_error(spark, base).collect()}
    flat = bf.flatten(rows(base, "weather_payloads"))
    observed = {}
    for r in flat:
        if r["requested_at"] >= r["ts_hour"] + dt.timedelta(hours=1):
            k = (r["location"], r["ts_hour"])
            if k not in observed or (r["requested_at"], r["fetch_id"]) > observed[k][0]:
                observed[k] = ((r["requested_at"], r["fetch_id"]), r["temperature_2m"])
    errs = collections.defaultdict(list)
    for r in flat:
        if r["requested_at"] < r["ts_hour"]:
            k = (r["location"], r["ts_hour"])
            obs = observed.get(k, (None, None))[1]
            if obs is None or r["temperature_2m"] is None:
                continue
            secs = (r["ts_hour"] - r["requested_at"]).total_seconds()
            lead = int(-(-secs // 3600))
            errs[lead].append(abs(r["temperature_2m"] - obs))
    assert set(got) == set(errs)
    for lead, es in errs.items():
        pairs, mean, mx = got[lead]
        assert pairs == len(es)
        assert mean == pytest.approx(float(sum(es) / len(es)), rel=1e-9)
        assert mx == max(es).quantize(decimal.Decimal("0.0001"))
