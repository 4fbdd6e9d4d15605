"""Hand-made rows for values that the tables seldom hold, with the expected rows written out."""

import datetime as dt

from pyspark.sql import functions as F

from gravewise.operators.graph import connected_components
from gravewise.operators.polygons import points_in_polygons
from gravewise.plans import exports, kinship, records
from gravewise.sources.tables import read_table

LANDING = "file_id long, file_name string, file_kind string, line_no int, line string, landed_at timestamp"


def landing(spark, lines):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, "f", "burial_register", 1, line, at + dt.timedelta(days=i))
                                  for i, line in enumerate(lines)], LANDING)


def test_links_without_a_source_are_shown(spark):
    rows = [(1, 1, 2, "spouse", 0.3, None), (2, 1, 3, "spouse", 0.3, "ml_inferred"), (3, 1, 4, "spouse", 0.5, "ml_inferred")]
    links = spark.createDataFrame(rows, "link_id long, person_a_id long, person_b_id long, relationship_type string, "
                                        "confidence double, evidence_source string")
    assert sorted(r.link_id for r in records.visible_links(links).collect()) == [1, 3]


def test_slugs_pass_over_numbers_in_names(spark):
    names = ["St Mary", "St Mary", "St Mary 2", "St Mary", "St Mary 3", "St Mary 2"]
    table = spark.createDataFrame(list(enumerate(names)), "cemetery_id long, name string")
    assert [r.slug for r in records.unique_slugs(table).orderBy("cemetery_id").collect()] == [
        "st-mary", "st-mary-4", "st-mary-2", "st-mary-5", "st-mary-3", "st-mary-2-2"]


def test_components_of_long_chains_and_crowded_nodes(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    star = [(5, i) for i in range(2000, 2400)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (3, 1300), (None, 1)], "src long, dst long")
    got = dict(tuple(r) for r in connected_components(edges).collect())
    want = {i: 3 for i in range(1000, 1301)} | {i: 5 for i in range(2000, 2400)} | {3: 3, 5: 5, 7: 7}
    assert got == want


def test_long_names_get_different_slugs(spark):
    names = ["a" * 118 + end for end in ("bc", "bc", "de", "de", "fg")] + ["a" * 118 + "-2", "St Mary"]
    table = spark.createDataFrame(list(enumerate(names)), "cemetery_id long, name string")
    slugs = [r.slug for r in records.unique_slugs(table).orderBy("cemetery_id").collect()]
    assert len(set(slugs)) == len(slugs) and max(map(len, slugs)) == 120
    assert slugs[0] == names[0] and slugs[2] == names[2] and slugs[4:] == [names[4], names[5], "st-mary"]


def test_dates_of_other_precision_are_not_printed(spark):
    day = dt.date(1901, 3, 7)
    table = spark.createDataFrame([(p, day) for p in ("exact", "year", "decade", "circa", "unknown", None)],
                                  "precision string, day date")
    got = [r[0] for r in table.select(exports._event("BIRT", F.col("day"), F.col("precision"))).collect()]
    assert got == ["1 BIRT\n2 DATE 7 MAR 1901", "1 BIRT\n2 DATE 1901", "1 BIRT\n2 DATE ABT 1901", None, None, None]


def test_boundaries_beyond_the_globe_still_contain_plots(spark):
    ring = lambda *points: [dict(lat=a, lng=b) for a, b in points]
    polygons = spark.createDataFrame(
        [(1, ring((0.0, 0.0), (0.0, 200.0), (95.0, 200.0), (95.0, 0.0))), (2, ring((0.0, 0.0), (0.0, 9.0), (None, 9.0)))],
        "section_id long, boundary array<struct<lat: double, lng: double>>")
    points = spark.createDataFrame([(7, 5.0, 5.0), (8, -5.0, 5.0)], "plot_id long, lat double, lng double")
    got = points_in_polygons(points, polygons, "plot_id", "section_id").collect()
    assert [tuple(r) for r in got] == [(7, 1)]


def test_relatives_without_any_link(spark, sf_small, tmp_path):
    for name in ("genealogy_links", "burials", "plots", "sections"):
        table = read_table(spark, sf_small, name)
        (table.limit(0) if name == "genealogy_links" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert kinship.relatives_graves(spark, str(tmp_path)).collect() == []
