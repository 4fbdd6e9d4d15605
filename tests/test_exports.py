import datetime as dt
import json
import math

import pytest

from gravewise.plans import dashboards, exports, tours

from .conftest import data_dir
from .oracle import assert_same, duck


def compliant(ring):
    if ring is None:
        return False
    n = len(ring) - 1 if len(ring) > 1 and ring[0] == ring[-1] else len(ring)
    if n < 3 or n > 64:
        return False
    for v in ring:
        if v["lat"] is None or v["lng"] is None or not -90 <= v["lat"] <= 90 or not -180 <= v["lng"] <= 180:
            return False
    area = sum(ring[i]["lng"] * ring[(i + 1) % len(ring)]["lat"]
               - ring[(i + 1) % len(ring)]["lng"] * ring[i]["lat"] for i in range(len(ring)))
    return area != 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geojson_features(spark, folder):
    root = data_dir(folder)
    rows = duck(root).execute("select section_id, cemetery_id, name, code, boundary from sections").fetchall()
    got = {r.section_id: (r.cemetery_id, json.loads(r.feature))
           for r in exports.geojson_export(spark, root).collect()}
    want = {}
    for sid, cid, name, code, ring in rows:
        if not compliant(ring):
            continue
        pts = [[v["lng"], v["lat"]] for v in ring]
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        want[sid] = (cid, {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [pts]},
                           "properties": {"section_id": sid, "name": name, "code": code}})
    assert got == want


def gdate(d, p):
    if p == "year":
        return str(d.year)
    if p == "decade":
        return f"ABT {d.year}"
    return f"{d.day} {d.strftime('%b').upper()} {d.year}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gedcom_records(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    people = con.execute("select person_id, given_names, family_name, gender, birth_date, birth_date_precision, "
                         "death_date, death_date_precision from persons "
                         "where merge_into_id is null and deleted_at is null").fetchall()
    burials = con.execute("select b.person_id, b.burial_id, b.interment_date, trim(c.name) from burials b "
                          "join plots p using (plot_id) join sections s using (section_id) "
                          "join cemeteries c on c.cemetery_id = s.cemetery_id").fetchall()
    by_person = {}
    for pid, bid, d, place in burials:
        by_person.setdefault(pid, []).append((d is None, d or dt.date.min, bid, place))
    want = {}
    for pid, g, f, sex, bd, bp, dd, dp in people:
        if pid not in by_person:
            continue
        lines = [f"0 @I{pid}@ INDI", f"1 NAME {(g or '').strip()} /{(f or '').strip()}/"]
        if sex and sex.upper() in ("M", "F", "X"):
            lines.append(f"1 SEX {sex.upper()}")
        if bd is not None and bp is not None and bp != "unknown":
            lines += ["1 BIRT", f"2 DATE {gdate(bd, bp)}"]
        if dd is not None and dp is not None and dp != "unknown":
            lines += ["1 DEAT", f"2 DATE {gdate(dd, dp)}"]
        for _, _, _, place in sorted(by_person[pid]):
            lines += ["1 BURI", f"2 PLAC {place}"]
        want[pid] = ("\n".join(lines), len(by_person[pid]))
    got = {r.person_id: (r.record, r.n_burials) for r in exports.gedcom_export(spark, root).collect()}
    assert got == want


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    x = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 6371000.0 * 2 * math.atan2(math.sqrt(x), math.sqrt(1 - x))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walking_tours_equal_plain_greedy(spark, folder):
    root = data_dir(folder)
    rows = duck(root).execute("select section_id, plot_id, lat, lng, priority from plots "
                              "where maintenance_flag and lat is not null and lng is not null").fetchall()
    secs = {}
    for s, p, la, lo, pr in rows:
        secs.setdefault(s, []).append((p, la, lo, pr))
    want = {}
    for s, stops in secs.items():
        stops.sort()
        cur, seen, order, legs = 0, {0}, [0], [0.0]
        while len(order) < len(stops):
            best = None
            for j, (p, la, lo, pr) in enumerate(stops):
                if j in seen:
                    continue
                w = 1 - 0.037 * pr if pr is not None and 1 <= pr <= 5 else 1.0
                c = hav(stops[cur][1:3], (la, lo)) * w
                if best is None or c < best[0] or (c == best[0] and p < stops[best[1]][0]):
                    best = (c, j)
            j = best[1]
            legs.append(hav(stops[cur][1:3], stops[j][1:3]))
            order.append(j)
            seen.add(j)
            cur = j
        total = sum(legs)
        cum = 0.0
        for i, (j, leg) in enumerate(zip(order, legs)):
            cum += leg
            want[(s, i)] = (stops[j][0], leg, cum, total, math.floor(total / 4200 * 60))
    got = {(r.section_id, r.seq): (r.plot_id, r.leg_m, r.cum_m, r.tour_m, r.tour_minutes)
           for r in tours.walking_tours(spark, root).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0] and g[4] == w[4]
        assert all(abs(a - b) < 1e-6 for a, b in zip(g[1:4], w[1:4]))


def test_summary_refresh_swaps_whole_table(spark, sf_mid, sf_small, tmp_path):
    base = str(tmp_path / "summary")
    first = exports.refresh_summary_table(spark, sf_small, base, "summary_swap_test")
    assert_same(first, duck(sf_small), dashboards.CEMETERY_SUMMARY_SQL)
    second = exports.refresh_summary_table(spark, sf_mid, base, "summary_swap_test")
    assert_same(second, duck(sf_mid), dashboards.CEMETERY_SUMMARY_SQL)
    assert_same(spark.table("summary_swap_test"), duck(sf_mid), dashboards.CEMETERY_SUMMARY_SQL)


def test_feature_collection_files(spark, sf_small, tmp_path):
    out = str(tmp_path / "geo")
    feats = exports.geojson_export(spark, sf_small)
    exports.write_feature_collections(feats, out)
    docs = spark.read.text(out).collect()
    n = sum(len(json.loads(d.value)["features"]) for d in docs)
    assert n == feats.count()


def test_gedcom_files_are_complete_documents(spark, sf_small, tmp_path):
    import os

    from gravewise.sources.tables import Tables
    out = str(tmp_path / "ged")
    exports.write_gedcom(Tables(spark, sf_small), out, files_per_cemetery=3)
    people, families = set(), set()
    files = [os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.startswith("part-")]
    for f in files:
        text = open(f, encoding="utf-8").read()
        if not text.strip():
            continue
        lines = text.rstrip("\n").split("\n")
        assert lines[0] == "0 HEAD" and lines[-1] == "0 TRLR"
        assert sum(1 for x in lines if x == "0 HEAD") == 1
        defined = [x.split(" ")[1] for x in lines if x.endswith(("@ INDI", "@ FAM"))]
        assert len(defined) == len(set(defined))
        uses = [x.split(" ")[2] for x in lines if x.startswith(("1 HUSB", "1 WIFE", "1 CHIL", "1 FAMS", "1 FAMC"))]
        assert set(uses) <= set(defined)
        assert sum(u.startswith("@I") for u in uses) == sum(u.startswith("@F") for u in uses)
        people |= {x for x in defined if x.startswith("@I")}
        families |= {x for x in defined if x.startswith("@F")}
    assert len(people) == exports.gedcom_export(spark, sf_small).count()
    assert len(families) == exports.gedcom_families(spark, sf_small).count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_families_equal_sql(spark, folder):
    root = data_dir(folder)
    assert_same(exports.gedcom_families(spark, root), duck(root), exports.GEDCOM_FAMILIES_SQL)


def test_families_by_hand(spark):
    people = spark.createDataFrame([(1, "F"), (2, "m"), (3, None), (4, "F"), (5, "X"), (6, "M")],
                                   "person_id long, gender string")
    links = spark.createDataFrame(
        [(1, 3, "parent_child"), (2, 3, " Parent_Child"), (2, 3, "parent_child"), (1, 4, "parent_child"),
         (5, 4, "spouse"), (4, 5, "spouse"), (6, 6, "spouse"), (6, 99, "parent_child"), (6, 1, "sibling")],
        "person_a_id long, person_b_id long, relationship_type string")
    got = {(r.husband_id, r.wife_id, tuple(r.children)) for r in exports.families(people, links).collect()}
    assert got == {(2, 1, (3,)), (None, 1, (4,)), (5, 4, ())}
