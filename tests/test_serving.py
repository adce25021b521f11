"""Served documents agree with a brute-force pandas answer per request."""

import datetime as dt
import json

import pandas as pd
import pytest
from gridpulse.plans import lookups

TTL = pd.Timedelta(seconds=3600)


def _utc_naive(s):
    s = pd.to_datetime(s)
    return s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s


def _live(writes, at):
    made = writes[(writes.written_at <= at) & (writes.written_at > at - TTL)]
    made = made.sort_values(["written_at", "batch_id"]).groupby(["timewindow", "city_id"]).tail(1)
    return made


def _ms(t):
    return int(pd.Timestamp(t).value // 1_000_000)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_served_documents_match_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    served = lookups.serve_api_requests(spark, base).toPandas()
    parsed = lookups.parse_api_requests(spark, base).toPandas().set_index("request_id")
    writes = pd.read_parquet(f"{base}/power_windows.parquet")
    marks = pd.read_parquet(f"{base}/window_marks.parquet")
    for c in ("timewindow", "written_at"):
        writes[c] = _utc_naive(writes[c])
        marks[c] = _utc_naive(marks[c])
    checked = 0
    for row in served.itertuples():
        at = pd.Timestamp(row.received_at)
        req = parsed.loc[row.request_id]
        if row.route in ("recent", "most_recent_timestamp", "by_timestamp"):
            m = marks[(marks.written_at <= at) & (marks.written_at > at - TTL)]
            marker = m.sort_values(["written_at", "batch_id"]).timewindow.iloc[-1] if len(m) else None
            doc = json.loads(row.document)
            if row.route == "most_recent_timestamp":
                assert doc == {"timestamp": _ms(marker) if marker is not None else 0}
                continue
            t = marker if row.route == "recent" else pd.Timestamp(int(req.timestamp_ms), unit="ms")
            want = {} if t is None else {
                int(r.city_id): r.power for r in _live(writes, at).itertuples() if r.timewindow == t}
            got = {p["city"]["cityId"]: p["power"] for p in doc["power"]}
            assert got == want
            checked += 1
        elif row.route == "by_city" and row.status == 200:
            live = _live(writes, at)
            mine = live[live.city_id == req.city_id].sort_values("timewindow", ascending=False)
            want = [(_ms(r.timewindow), r.power) for r in mine.head(int(req.row_limit)).itertuples()]
            doc = json.loads(row.document)
            assert [(p["timestamp"], p["power"]) for p in doc["power"]] == want
            assert ("city" in doc) == bool(want)
            checked += 1
    assert checked > 0
