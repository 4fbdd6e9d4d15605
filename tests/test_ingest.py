"""Ingest jobs against plain-Python re-computations over the same rows."""

import datetime as dt
import hashlib
import json
import math
import re

import pytest
from .oracle import duck

FOLDERS = ["sf0.01", "odd"]


def _lines(root, kind):
    rows = duck(root).execute(
        "select distinct on (file_id, line_no) file_id, line_no, line, landed_at "
        f"from landing_lines where file_kind = '{kind}'").fetchall()
    return sorted(rows, key=lambda r: (r[3], r[0], r[1]))


def _date(s):
    for rx, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{2}\.\d{2}\.\d{4}$", "%d.%m.%Y"),
                    (r"^\d{2}/\d{2}/\d{4}$", "%m/%d/%Y"), (r"^\d{4}/\d{2}/\d{2}$", "%Y/%m/%d")):
        if re.match(rx, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                pass
    return None


def test_register_dates_hand_cases(spark):
    from gravewise.functions.dates import parse_register_date
    cases = {"2021-02-30": None, "1999-11-5": None, "1893-09-07 00:00": None, "circa 1890": None,
             "0": None, "": None, "2001-06-18": dt.date(2001, 6, 18),
             "24.07.2011": dt.date(2011, 7, 24), "12/03/2009": dt.date(2009, 12, 3),
             "1935/01/07": dt.date(1935, 1, 7), "02/30/2001": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_register_date("s").alias("d")).collect()}
    assert got == cases


def _decimal(s):
    s = s.strip()
    if not re.match(r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def expected_ocr(body):
    try:
        v = json.loads(body)
    except ValueError:
        return None, "malformed"
    if isinstance(v, dict) and v.get("error") is True:
        return None, v.get("msg") or "error"
    fields = (v.get("fields") if isinstance(v, dict) else None) or {}

    def d(x):
        s = (x or "").strip()
        return "" if s == "0" else s
    conf = v.get("confidence") if isinstance(v, dict) else None
    conf = 0.0 if conf is None else float(conf)
    out = (fields.get("name") or "", d(fields.get("birth")), d(fields.get("death")), conf)
    return out, None if conf >= 0.72 else "low_confidence"


CACHE_WARMING_SQL = """
with a as (select plot_id, page_kind, ts from portal_hits
           where plot_id is not null and ts >= (select max(ts) from portal_hits) - interval 72 hour),
top as (select plot_id, max(ts) as last_accessed from a group by plot_id
        order by last_accessed desc, plot_id limit 847)
select distinct t.plot_id, a.page_kind as kind,
  md5(cast(t.plot_id as varchar) || '::' || a.page_kind || '::granite') as cache_key, t.last_accessed
from top t join a on a.plot_id = t.plot_id where a.page_kind in ('plot', 'burial', 'photo')
"""
