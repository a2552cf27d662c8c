import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from wonledger.plans import captures as jobs

TIME_TEXT = re.compile(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d|\+\d{4})?", re.ASCII)
FOLDERS = ["sf0.001", "sf0.01", "odd"]


def parse_time(text):
    """(UTC time, offset in seconds) by the standard library's ISO reader."""
    m = TIME_TEXT.fullmatch(text or "")
    if not m:
        return None
    try:
        t = dt.datetime.fromisoformat(f"{m[1]}T{m[2]}.{(m[3] or '0')[:6]:0<6}{m[4] or 'Z'}")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc), int(t.utcoffset().total_seconds())


def _utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def _naive(ts):
    return None if ts is None else _utc(ts).replace(tzinfo=None)


def _expected_valid(base):
    rows = pq.read_table(os.path.join(base, "captures.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["capture_id"], r)
    out = {}
    for cid, r in seen.items():
        parsed = parse_time(r["captured_at"])
        if r["raw_text"] is None or parsed is None:
            continue
        out[cid] = dict(r, captured_utc=parsed[0], offset=parsed[1], received=_utc(r["received_at"]))
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, _expected_valid(base)


def test_read_captures(spark, folder):
    base, valid = folder
    got = {r.capture_id: r for r in jobs.read_captures(spark, base).collect()}
    assert set(got) == set(valid)
    for cid, e in valid.items():
        g = got[cid]
        assert g.raw_text == e["raw_text"]
        assert g.utc_offset_s == e["offset"]
        assert g.captured_at == _naive(e["captured_utc"])
