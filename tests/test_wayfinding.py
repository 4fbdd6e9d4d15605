"""Ways along walkways against Dijkstra's search over each whole cemetery."""

import math
from heapq import heappop, heappush

import pytest

from gravewise.plans import wayfinding
from gravewise.sources.tables import Tables

from .conftest import data_dir

RADIUS = 6371000.0


def metres(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * RADIUS * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def dijkstra(links, start):
    best, heap = {start: 0.0}, [(0.0, start)]
    while heap:
        length, node = heappop(heap)
        if length == best[node]:
            for other in links.get(node, ()):
                way = length + metres(node, other)
                if way < best.get(other, math.inf):
                    best[other] = way
                    heappush(heap, (way, other))
    return best


def expected(plots, sections, cemeteries, paths):
    nodes, links = {}, {}
    for p in paths:
        points = [None if v is None or None in (v.lat, v.lng) else (v.lat, v.lng) for v in p.line or ()]
        nodes.setdefault(p.cemetery_id, set()).update(filter(None, points))
        for a, b in zip(points, points[1:]):
            for step_free in (False, True) if p.accessible else (False,):
                if a and b:
                    ways = links.setdefault((p.cemetery_id, step_free), {})
                    ways.setdefault(a, set()).add(b)
                    ways.setdefault(b, set()).add(a)
    nearest = lambda at, cemetery: min(nodes.get(cemetery, ()), key=lambda n: (round(metres(at, n) * 1000), n), default=None)
    lengths = {}
    for c in cemeteries:
        start = nearest((c.lat, c.lng), c.cemetery_id) if None not in (c.lat, c.lng) else None
        for step_free in (False, True):
            lengths[c.cemetery_id, step_free] = dijkstra(links.get((c.cemetery_id, step_free), {}), start) if start else {}
    home = {s.section_id: s.cemetery_id for s in sections}
    for p in plots:
        if None not in (p.lat, p.lng):
            cemetery = home.get(p.section_id)
            entry = nearest((p.lat, p.lng), cemetery)
            ways = [lengths.get((cemetery, step_free), {}).get(entry) for step_free in (False, True)]
            yield p.plot_id, (cemetery, metres((p.lat, p.lng), entry) if entry else None, *ways)


def compare(tables, **options):
    got = {r.plot_id: tuple(r)[1:] for r in wayfinding.ways_to_plots(*tables, **options).collect()}
    want = dict(expected(*(t.collect() for t in tables)))
    assert got.keys() == want.keys() and want
    for plot, values in want.items():
        assert all(a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))
                   for a, b in zip(got[plot], values, strict=True)), (plot, got[plot], values)
    return want


@pytest.mark.parametrize("scale, block_nodes", [("sf0.001", 5), ("sf0.01", 20_000), ("odd", 20_000)])
def test_ways_equal_a_search_of_each_cemetery(spark, scale, block_nodes):
    t = Tables(spark, data_dir(scale))
    want = compare((t.plots, t.sections, t.cemeteries, t.paths), block_nodes=block_nodes)
    if scale != "odd":
        assert any(w[2] is None for w in want.values()) and any(w[3] and w[3] > w[2] for w in want.values())


def test_made_up_walkways(spark):
    at = lambda *points: [None if p is None else (p[0] / 1e4, None if p[1] is None else p[1] / 1e4) for p in points]
    paths = [(1, at((0, 0), (0, 9), (9, 9)), True), (1, at((0, 0), (9, 9)), None), (1, at((9, 9), None, (30, 30)), True),
             (1, at((30, 30), (40, None), (50, 50)), True), (1, at((9, 9), (9, 9), (12, 9)), False), (1, at((70, 70)), True),
             (1, None, True), (1, [], True), (2, at((0, 0), (0, 5)), True), (3, at((0, 0), (5, 0)), True)]
    plots = [(1, 10, *at((1, 0))[0]), (2, 10, *at((8, 9))[0]), (3, 10, *at((29, 31))[0]), (4, 10, None, 1.0),
             (5, 10, 80.0, 179.0), (6, 20, 0.0, 0.0), (7, 30, 0.0, 0.0), (8, 40, 0.0, 0.0), (9, 50, 0.0, 0.0),
             (10, 10, *at((12, 9))[0]), (11, 10, *at((0, 4.5))[0])]
    tables = (spark.createDataFrame(plots, "plot_id long, section_id long, lat double, lng double"),
              spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, 4)], "section_id long, cemetery_id long"),
              spark.createDataFrame([(1, 0.0, 0.0), (2, None, 0.0), (3, 0.0, 0.0), (4, 0.0, 0.0)],
                                    "cemetery_id long, lat double, lng double"),
              spark.createDataFrame(paths, "cemetery_id long, line array<struct<lat: double, lng: double>>, accessible boolean"))
    compare(tables)
    compare(tables, block_nodes=1)
    assert wayfinding.ways_to_plots(tables[0].limit(0), *tables[1:]).collect() == []
    assert {tuple(r)[2:] for r in wayfinding.ways_to_plots(*tables[:3], tables[3].limit(0)).collect()} == {(None,) * 3}


def test_few_nodes_are_compared_where_walkways_are_dense(spark, monkeypatch):
    nodes = spark.range(2500).selectExpr("1L cemetery_id", "id % 50 * 1e-5 n_lat", "id div 50 * 1e-5 n_lng", "id node")
    plots = spark.range(40).selectExpr("id plot_id", "1L cemetery_id", "id * 1e-5 + 2e-6 lat", "2e-4 + 2e-6 lng")
    compared = []

    def counted(*args, **options):
        pairs = within_distance(*args, **options)
        compared.append(pairs.count())
        return pairs

    within_distance = wayfinding.within_distance
    monkeypatch.setattr(wayfinding, "within_distance", counted)
    found = {r.plot_id: r.node for r in wayfinding.nearest_nodes(plots, nodes, "plot_id").collect()}
    assert found == {k: 20 * 50 + k for k in range(40)}
    assert sum(compared) < 40 * 64
