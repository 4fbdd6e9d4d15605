"""Queries without a SQL twin: checked against plain Python over the same rows."""

import math
import re

import pytest

from gravewise.plans import dashboards, records, rules

from .conftest import data_dir
from .oracle import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_one_percent_of_rank(spark, folder):
    root = data_dir(folder)
    rows = duck(root).execute("select lower(trim(material)), inscription_confidence from headstones "
                              "where inscription_confidence is not null").fetchall()
    groups = {}
    for m, c in rows:
        groups.setdefault(m, []).append(c)
    got = {r.material: r for r in dashboards.ocr_confidence_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for m, vals in groups.items():
        vals.sort()
        n = len(vals)
        r = got[m]
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (m, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_visitors_estimate_bounds(spark, folder):
    root = data_dir(folder)
    exact = {(d, k): (v, h) for d, k, v, h in duck(root).execute(
        "select cast(ts as date), page_kind, count(distinct visitor_id), count(distinct hit_id) "
        "from portal_hits where page_kind is not null group by all").fetchall()}
    got = {(r.day, r.page_kind): r for r in dashboards.approx_daily_visitors(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (v, h) in exact.items():
        est = got[k].visitors_est
        assert got[k].hits == h
        if v <= 100:
            assert est == v
        else:
            assert abs(est - v) <= 0.05 * v


def _word(w):
    return rf"(?<![^\W_])(?:{w})(?![^\W_])"


@pytest.mark.parametrize("folder", FOLDERS)
def test_veteran_flags(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    rows = con.execute("select b.burial_id, b.veteran, h.inscription_text from burials b "
                       "left join headstones h on h.headstone_id = b.headstone_id").fetchall()
    words = "|".join(rules.VETERAN_WORDS)
    got = {r.burial_id: r for r in rules.veteran_flags(spark, root).collect()}
    assert set(got) == {r[0] for r in rows}
    for bid, vet, text in rows:
        t = text or ""
        inscribed = re.search(_word(words), t, re.I) is not None
        m = re.search(_word("army|navy"), t, re.I)
        r = got[bid]
        assert (r.veteran, r.inscribed, r.veteran_any) == (vet, inscribed, bool(vet) or inscribed)
        assert r.branch == (m.group(0).lower() if m else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_plot_code_parse(spark, folder):
    root = data_dir(folder)
    rows = duck(root).execute("select plot_id, plot_code from plots").fetchall()
    got = {r.plot_id: r for r in records.plot_code_parse(spark, root).collect()}
    compact = re.compile(r"(?<![^\W_])r(\d+)-l(\d+)-s(\d+)(?![^\W_])", re.I)
    for pid, code in rows:
        parts = []
        for i, word in enumerate(("row", "lot", "space")):
            m = re.search(rf"(?<![^\W_]){word}\s*(\d+)", code or "", re.I)
            c = compact.search(code or "")
            parts.append(m.group(1) if m else (c.group(i + 1) if c else None))
        r = got[pid]
        assert (r.row_no, r.lot_no, r.space_no) == tuple(parts), code
        assert r.parsed == all(p is not None for p in parts)


def test_section_access(spark, sf_mid):
    grants = [("keeper", 101), ("keeper", 101), ("keeper", 102), ("clerk", 103)]
    got = {(r.role, r.plot_id) for r in records.section_access(spark, sf_mid, grants).collect()}
    plots = duck(sf_mid).execute("select plot_id, section_id from plots").fetchall()
    want = {(role, p) for p, s in plots for role, g in set(grants) if g == s}
    assert got == want


def test_installments_sum_to_price(spark, sf_small):
    from pyspark.sql import functions as F
    df = rules.installment_schedule(spark, sf_small)
    sums = df.groupBy("plot_id").agg(F.sum("amount").alias("s"), F.max("total").alias("t"),
                                     F.min("balance").alias("b")).collect()
    assert sums and all(r.s == r.t and r.b == 0 for r in sums)
