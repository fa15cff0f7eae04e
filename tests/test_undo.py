"""Taking back drop files, against a plain-Python load without them."""

from __future__ import annotations

import datetime as dt

import pytest

from hourloom import jobs
from hourloom.operators.store import TableStore
from hourloom.plans import cycles, loads, models, undo
from hourloom.schemas import LISTINGS
from hourloom.sources import tables
from tests import bruteforce as bf
from tests.tables import rows

RUN_TS = dt.datetime(2026, 3, 3)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def loaded(base, bad):
    """The table loaded without the files that arrived on bad dates, and the
    rows that win with them."""
    drops = [(r["file_name"], r["arrived_at"], r["content"]) for r in rows(base, "drop_files")]
    stored = rows(base, "vehicle_listings")
    return bf.load_listings(stored, [d for d in drops if d[1].date() not in bad], RUN_TS), bf.winners(drops)


def as_dicts(df):
    return {r.listing_id: r.asDict() for r in df.collect()}


def test_undone_rows(spark, base):
    without, won = loaded(base, [jobs.BAD_DATE])
    want = {}
    for key, (_values, file, at) in won.items():
        if at.date() == jobs.BAD_DATE:
            row = without.get(key, dict.fromkeys(LISTINGS.names) | {"listing_id": key})
            want[key] = row | {"undone_file": file, "change": "restored" if key in without else "removed"}
    assert want and as_dicts(jobs.undo_drop_loads(spark, base)) == want


def test_tables_after_undoing_two_dates(spark, base, tmp_path, monkeypatch):
    """The first undo stops before it marks its files and runs again; files
    taken back neither load nor count again."""
    days = sorted({r["arrived_at"].date() for r in rows(base, "drop_files")})[:2]
    without, _won = loaded(base, days)
    store, files, weather = TableStore(spark, f"{tmp_path}/t"), tables.drop_files(spark, base), tables.weather(spark, base)
    stored = tables.listings(spark, base)
    first = loads.load_listings(store, files, stored, loads.DEFAULT_RUN_TS, undoable=True)
    cycles.summed_fact(store, cycles.with_sums(first.table, weather)).seed()

    def take_back(day):
        return undo.take_back(store, files.where(f"to_date(arrived_at) = '{day}'"), weather, stored).count()

    append = store.append

    def stop(df, name, *args, **kwargs):
        if name == loads.TAKEN_BACK:
            raise OSError("stopped for the test")
        return append(df, name, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(store, "append", stop)
        with pytest.raises(OSError):
            take_back(days[0])
    counts = [take_back(day) for day in (*days, days[0])]
    assert counts[0] and counts[2] == 0
    later = loads.load_listings(store, files, stored, dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), undoable=True)
    got = as_dicts(later.table)
    wrong = {key for key in got.keys() | without.keys() if got.get(key) != without.get(key)}
    assert not wrong
    fact = cycles.fact_of_sums(cycles.summed_fact(store).read())
    assert cycles.rows_differing(fact, models.hourly_fact(later.table, weather), ["location", "ts_hour"]).count() == 0
