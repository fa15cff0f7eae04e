"""Loading a folder of CSV files, salvaging rejected ones, and the history of
listings, against plain-Python results on the given tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from hourloom import jobs
from hourloom.operators.store import TableStore
from hourloom.plans import loads
from hourloom.sources import folders, tables
from tests import bruteforce as bf
from tests.tables import rows

RUN_TS = dt.datetime(2026, 3, 3)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def as_dicts(df):
    return {r.listing_id: r.asDict() for r in df.collect()}


def test_folder_load_survives_a_stop_before_files_move(spark, base, tmp_path, monkeypatch):
    texts = {}
    for r in sorted(rows(base, "drop_files"), key=lambda r: (r["arrived_at"], r["content"])):
        texts[r["file_name"]] = r["content"]
    incoming, processed = tmp_path / "in", tmp_path / "done"
    incoming.mkdir()
    for name, text in texts.items():
        (incoming / name).write_text(text, encoding="utf-8", newline="")
    store, stored = TableStore(spark, f"{tmp_path}/tables"), tables.listings(spark, base)
    want = bf.load_listings(rows(base, "vehicle_listings"), [(n, None, t) for n, t in texts.items()], RUN_TS)

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(folders.Folder, "move", stop)
        with pytest.raises(OSError):
            loads.load_folder(store, str(incoming), str(processed), stored)
    assert len(os.listdir(incoming)) >= len(texts)
    later = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    for _ in range(2):
        assert as_dicts(loads.load_folder(store, str(incoming), str(processed), stored, later)) == want
    accepted = {n for n, t in texts.items() if bf.file_verdict(t)[1] is None}
    assert {n for n in os.listdir(processed) if n.endswith(".csv")} == accepted
    assert {n for n in os.listdir(incoming) if n.endswith(".csv")} == texts.keys() - accepted


def test_many_files_move_in_few_calls_and_none_is_written_over(spark, tmp_path, monkeypatch):
    incoming, processed = tmp_path / "in", tmp_path / "done"
    incoming.mkdir(), processed.mkdir()
    names = ["a+b c.csv", "[1]{2},*?.csv", "back\\slash.csv", *(f"{i}.csv" for i in range(2500))]
    for name in names:
        (incoming / name).write_text("new")
    calls = []
    together = folders.Folder._move_together
    monkeypatch.setattr(folders.Folder, "_move_together", lambda self, files, target: calls.append(len(files)) or together(self, files, target))
    folders.Folder(spark, str(incoming)).move(iter(names), str(processed))
    assert sorted(os.listdir(processed)) == sorted(names) and not os.listdir(incoming) and len(calls) == 3
    (incoming / "1.csv").write_text("newer")
    folders.Folder(spark, str(incoming)).move(["1.csv"], str(processed))
    assert (processed / "1.csv").read_text() == "new" and len(os.listdir(processed)) == len(names) + 1


def test_empty_folder_changes_nothing(spark, sf001, tmp_path):
    stored = tables.listings(spark, sf001).limit(5)
    got = loads.load_folder(TableStore(spark, f"{tmp_path}/t"), f"{tmp_path}/none", f"{tmp_path}/done", stored)
    assert got.count() == 5


def test_salvaged_rows(spark, base):
    won, known = {}, {r["listing_id"] for r in rows(base, "vehicle_listings")}
    for r in sorted(rows(base, "drop_files"), key=lambda r: (r["file_name"].encode(), r["arrived_at"])):
        _n, reason, lines = bf.file_verdict(r["content"])
        ids = collections.Counter(line[2]["listing_id"] for line in lines or ())
        for number, _raw, values, empty, bad in lines or ():
            if reason is None:
                known.add(values["listing_id"])
            if reason is None or not (empty or bad or ids[values["listing_id"]] > 1):
                won[values["listing_id"]] = (reason, values | {"source_file": r["file_name"], "line_no": number})
    want = {k: v | {"was_missing": k not in known} for k, (reason, v) in won.items() if reason is not None}
    assert want and as_dicts(jobs.salvage_rejected_drops(spark, base)) == want


def test_listing_history(spark, base):
    versions = collections.defaultdict(list)
    for r in rows(base, "vehicle_listings"):
        versions[r["listing_id"]].append((r["ingested_at"], 0, b"", b"", {c: r[c] for c in bf.COLS}, r["source_file"]))
    for r in rows(base, "drop_files"):
        _n, reason, lines = bf.file_verdict(r["content"])
        for line in lines or () if reason is None else ():
            versions[line[2]["listing_id"]].append((r["arrived_at"], 1, r["file_name"].encode(), r["content"].encode(), line[2], r["file_name"]))
    want = {}
    for key, found in versions.items():
        by_start = {v[0]: v for v in sorted(found, key=lambda v: v[:4])}
        kept = []
        for v in by_start.values():
            if not kept or kept[-1][4] != v[4]:
                kept.append(v)
        for i, v in enumerate(kept):
            want[key, i + 1] = v[4] | {"version": i + 1, "valid_from": v[0], "valid_to": kept[i + 1][0] if i + 1 < len(kept) else None, "source_file": v[5]}
    assert {(r.listing_id, r.version): r.asDict() for r in jobs.listing_history(spark, base).collect()} == want


def test_history_deals_versions_by_listing_once(spark, sf001, capsys):
    jobs.listing_history(spark, sf001).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(listing_id") == 1


def test_wide_price_series_over_the_given_tables(spark, base, tmp_path):
    wide = jobs.price_series_wide(spark, base)
    wide.write.parquet(f"{tmp_path}/wide")  # fails if two names differ only in case
    prices = {r.ts_hour: r.prices for r in jobs.price_series_pivot(spark, base).collect()}
    for row in spark.read.parquet(f"{tmp_path}/wide").collect():
        assert sorted(v for v in row[1:] if v is not None) == sorted(prices[row.ts_hour].values())
