"""Exports: GeoJSON section boundaries, GEDCOM person records, summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.operators import polygons as poly
from gravewise.plans.dashboards import summarize_cemeteries
from gravewise.session import materialize, scratch_path
from gravewise.sources.tables import Tables


def merge_properties(base: "F.Column", metadata: "F.Column") -> "F.Column":
    """Feature properties: the base map overlaid by metadata, metadata winning
    on equal keys (``map_concat`` alone rejects duplicate keys)."""
    kept = F.map_filter(base, lambda k, v: ~F.coalesce(F.map_contains_key(metadata, k),
                                                       F.lit(False)))
    return F.map_concat(kept, F.coalesce(metadata, F.create_map().cast("map<string,string>")))


def metadata_get(json_text: "F.Column", path: str) -> "F.Column":
    """A value from a JSON metadata column by JSON path, e.g. '$.denomination'."""
    return F.get_json_object(json_text, path)


def section_features(sections: DataFrame) -> DataFrame:
    """One GeoJSON Feature per compliant section boundary (ring closed, [lng, lat])."""
    ok = sections.filter(poly.boundary_failure("boundary").isNull())
    ring = F.transform(poly.close_ring("boundary"), lambda v: F.array(v["lng"], v["lat"]))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates"))
        .alias("geometry"),
        F.struct("section_id", "name", "code").alias("properties"))
    return ok.select("cemetery_id", "section_id",
                     F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def geojson_export(spark: SparkSession, root: str) -> DataFrame:
    return section_features(Tables(spark, root).sections)


def skipped_sections(sections: DataFrame) -> DataFrame:
    return (sections.select("section_id", "cemetery_id",
                            poly.boundary_failure("boundary").alias("reason"))
            .filter(F.col("reason").isNotNull()))


def write_feature_collections(features: DataFrame, path: str) -> None:
    """One FeatureCollection document per cemetery, features by section_id.

    Sections are a small fixed dimension per cemetery, so one document per
    cemetery stays small.
    """
    docs = (features.groupBy("cemetery_id")
            .agg(F.sort_array(F.collect_list(F.struct("section_id", "feature"))).alias("f"))
            .select("cemetery_id", F.concat(
                F.lit('{"type":"FeatureCollection","features":['),
                F.array_join(F.transform("f", lambda x: x["feature"]), ","),
                F.lit("]}")).alias("value")))
    docs.repartition("cemetery_id").write.mode("overwrite").partitionBy("cemetery_id").text(path)


def _gedcom_date(d, precision):
    exact = F.concat_ws(" ", F.date_format(d, "d"), F.upper(F.date_format(d, "MMM")),
                        F.year(d).cast("string"))
    return (F.when(precision == "year", F.year(d).cast("string"))
            .when(precision == "decade", F.concat(F.lit("ABT "), F.year(d).cast("string")))
            .otherwise(exact))


def _event(tag, d, precision):
    show = d.isNotNull() & precision.isin("exact", "year", "decade")
    return F.when(F.coalesce(show, F.lit(False)),
                  F.concat(F.lit(f"1 {tag}\n2 DATE "), _gedcom_date(d, precision)))


def located_burials(burials, plots, sections, cemeteries) -> DataFrame:
    """Burials whose plot, section and cemetery exist, with the cemetery's name as ``place``."""
    return (burials.select("burial_id", "person_id", "plot_id", "interment_date")
            .join(plots.select("plot_id", "section_id"), "plot_id")
            .join(sections.select("section_id", "cemetery_id"), "section_id")
            .join(cemeteries.select("cemetery_id", F.trim("name").alias("place")), "cemetery_id"))


def gedcom_records(persons, burials, plots, sections, cemeteries) -> DataFrame:
    """GEDCOM INDI record per live person with at least one fully located burial."""
    b = located_burials(burials, plots, sections, cemeteries)
    per_person = (b.groupBy("person_id")
                  .agg(F.sort_array(F.collect_list(F.struct(
                      F.col("interment_date").isNull().alias("k0"),
                      F.col("interment_date").alias("k1"), F.col("burial_id").alias("k2"),
                      F.col("place"), F.col("cemetery_id")))).alias("bur")))
    live = persons.filter(F.col("merge_into_id").isNull() & F.col("deleted_at").isNull())
    p = live.join(per_person, "person_id")
    sex = F.upper(F.col("gender"))
    lines = F.array(
        F.concat(F.lit("0 @I"), F.col("person_id").cast("string"), F.lit("@ INDI")),
        F.concat(F.lit("1 NAME "), F.coalesce(F.trim("given_names"), F.lit("")), F.lit(" /"),
                 F.coalesce(F.trim("family_name"), F.lit("")), F.lit("/")),
        F.when(sex.isin("M", "F", "X"), F.concat(F.lit("1 SEX "), sex)),
        _event("BIRT", F.col("birth_date"), F.col("birth_date_precision")),
        _event("DEAT", F.col("death_date"), F.col("death_date_precision")))
    buri = F.transform("bur", lambda x: F.concat(F.lit("1 BURI\n2 PLAC "), x["place"]))
    record = F.array_join(F.concat(F.filter(lines, lambda x: x.isNotNull()), buri), "\n")
    return p.select("person_id", "gender", record.alias("record"), F.size("bur").cast("long").alias("n_burials"),
                    F.col("bur")[0]["cemetery_id"].alias("cemetery_id"))


def gedcom_export(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gedcom_records(t.persons, t.burials, t.plots, t.sections, t.cemeteries) \
        .drop("cemetery_id", "gender")


GEDCOM_HEADER = "0 HEAD\n1 SOUR gravewise\n1 GEDC\n2 VERS 5.5.1\n2 FORM LINEAGE-LINKED\n1 CHAR UTF-8"
GEDCOM_TRAILER = "0 TRLR"


def families(people: DataFrame, links: DataFrame) -> DataFrame:
    """(husband_id, wife_id, children): couples and lone parents among ``people``.

    ``people`` has person_id and gender.  Spouses and parents of a common child
    are couples; a child with one known parent belongs to that parent's own
    family.  The husband is the one that ranks first by gender (M, others, F),
    then by id; a lone parent is the wife if F.  Links to others or to oneself
    don't count.
    """
    sex = F.upper("gender")
    rank = F.when(sex == "M", 0).when(sex == "F", 2).otherwise(1)
    who = people.select("person_id", F.struct(rank.alias("rank"), F.col("person_id").alias("id")).alias("who"))
    ends = (links.select(F.lower(F.trim("relationship_type")).alias("kind"), "person_a_id", "person_b_id")
            .filter(F.col("kind").isin("spouse", "parent_child") & (F.col("person_a_id") != F.col("person_b_id")))
            .join(who.toDF("person_a_id", "a"), "person_a_id")
            .join(who.toDF("person_b_id", "b"), "person_b_id"))

    def with_later(one, i):
        return F.transform(F.slice("parents", i + 2, F.size("parents")),
                           lambda two: F.struct(one.alias("one"), two.alias("two")))

    nobody = F.lit(None).cast("struct<rank:int,id:bigint>")
    alone = F.array(F.struct(F.col("parents")[0].alias("one"), nobody.alias("two")))
    born = (ends.filter("kind = 'parent_child'").groupBy(F.col("person_b_id").alias("child"))
            .agg(F.array_sort(F.collect_set("a")).alias("parents"))
            .select("child", F.explode(F.when(F.size("parents") == 1, alone)
                                       .otherwise(F.flatten(F.transform("parents", with_later)))).alias("pair"))
            .select("pair.one", "pair.two", "child"))
    married = ends.filter("kind = 'spouse'").select(
        F.least("a", "b").alias("one"), F.greatest("a", "b").alias("two"), F.lit(None).cast("long").alias("child"))
    lone_mother = F.col("two").isNull() & (F.col("one.rank") == 2)
    return (born.unionByName(married).groupBy("one", "two")
            .agg(F.array_sort(F.collect_set("child")).alias("children"))
            .select(F.when(~lone_mother, F.col("one.id")).alias("husband_id"),
                    F.when(lone_mother, F.col("one.id")).otherwise(F.col("two.id")).alias("wife_id"),
                    "children"))


def gedcom_families(spark: SparkSession, root: str) -> DataFrame:
    """Families of the persons that the GEDCOM export holds."""
    t = Tables(spark, root)
    people = (t.persons.filter("merge_into_id is null and deleted_at is null").select("person_id", "gender")
              .join(located_burials(t.burials, t.plots, t.sections, t.cemeteries), "person_id", "left_semi"))
    return families(people, t.genealogy_links)


GEDCOM_FAMILIES_SQL = """
with e as (
  select person_id as id, case upper(gender) when 'M' then 0 when 'F' then 2 else 1 end as r
  from persons where merge_into_id is null and deleted_at is null and person_id in (
    select b.person_id from burials b join plots using (plot_id) join sections s using (section_id)
    join cemeteries c on c.cemetery_id = s.cemetery_id)),
l as (
  select distinct lower(trim(relationship_type)) as kind, a.id as a, a.r as ar, b.id as b, b.r as br
  from genealogy_links join e a on a.id = person_a_id join e b on b.id = person_b_id where a.id <> b.id),
pc as (select * from l where kind = 'parent_child'),
f as (
  select x.a, x.ar, y.a as b, x.b as child from pc x join pc y on x.b = y.b
  where x.ar < y.ar or (x.ar = y.ar and x.a < y.a)
  union all select a, ar, null, b from pc x where not exists (select 1 from pc y where y.b = x.b and y.a <> x.a)
  union all select a, ar, b, null from l where kind = 'spouse' and (ar < br or (ar = br and a < b))
  union all select b, br, a, null from l where kind = 'spouse' and not (ar < br or (ar = br and a < b)))
select case when b is not null or ar < 2 then a end as husband_id, case when b is null and ar = 2 then a else b end as wife_id,
  coalesce(list_sort(list(distinct child) filter (where child is not null)), []) as children
from f group by a, ar, b
"""


def _pointer(letter: str, *ids) -> "F.Column":
    return F.concat(F.lit(f"@{letter}"), F.concat_ws("-", *(F.coalesce(F.col(i), F.lit(0)).cast("string") for i in ids)),
                    F.lit("@"))


def write_gedcom(t: Tables, path: str, files_per_cemetery: int = 4) -> None:
    """GEDCOM files per cemetery (a person goes with its first burial).

    Each cemetery is split into ``files_per_cemetery`` files by a hash of the
    person id, so a very large cemetery is written by several tasks.  Files
    land in ``cemetery_id=<id>/part=<n>/``; every file is a complete document:
    header, INDI records, FAM records, trailer.  A family is in the file of its
    husband, or else its wife.  Members from other files are repeated there, so
    that every pointer leads to a record of the same file; a person's record
    names the families of the file it is in.
    """
    file = ["cemetery_id", "part"]
    people = (gedcom_records(t.persons, t.burials, t.plots, t.sections, t.cemeteries)
              .withColumn("part", F.pmod(F.xxhash64("person_id"), F.lit(files_per_cemetery)))
              .transform(materialize))
    homes = people.select(F.col("person_id").alias("home"), *file)
    fams = (families(people, t.genealogy_links).withColumn("home", F.coalesce("husband_id", "wife_id"))
            .join(homes, "home").withColumn("family", _pointer("F", "husband_id", "wife_id"))
            .transform(materialize))

    def parent(column):
        return F.struct(F.col(column).alias("person_id"), F.lit("1 FAMS ").alias("tag"))

    members = F.concat(F.array(parent("husband_id"), parent("wife_id")),
                       F.transform("children", lambda c: F.struct(c.alias("person_id"), F.lit("1 FAMC ").alias("tag"))))
    named = (fams.select(*file, "family", F.explode(members).alias("m")).filter("m.person_id is not null")
             .select(*file, "m.person_id", F.concat("m.tag", "family").alias("line")))
    individuals = (people.select(*file, "person_id", F.lit(None).cast("string").alias("line")).unionByName(named)
                   .groupBy(*file, "person_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))
                   .join(people.select("person_id", "record"), "person_id")
                   .select(*file, F.lit(1).alias("k"), F.col("person_id").alias("id"),
                           F.concat_ws("\n", "record", "lines").alias("value")))
    fam_lines = F.concat_ws(
        "\n", F.concat(F.lit("0 "), "family", F.lit(" FAM")),
        F.when(F.col("husband_id").isNotNull(), F.concat(F.lit("1 HUSB "), _pointer("I", "husband_id"))),
        F.when(F.col("wife_id").isNotNull(), F.concat(F.lit("1 WIFE "), _pointer("I", "wife_id"))),
        F.transform("children", lambda c: F.concat(F.lit("1 CHIL @I"), c.cast("string"), F.lit("@"))))
    files = people.select(*file).distinct()
    parts = individuals.unionByName(fams.select(*file, F.lit(2).alias("k"), F.col("home").alias("id"),
                                                fam_lines.alias("value")))
    for k, text in ((0, GEDCOM_HEADER), (3, GEDCOM_TRAILER)):
        parts = parts.unionByName(files.select(*file, F.lit(k).alias("k"), F.lit(0).cast("long").alias("id"),
                                               F.lit(text).alias("value")))
    (parts.repartition(*file).sortWithinPartitions(*file, "k", "id", "value").select(*file, "value")
     .write.mode("overwrite").partitionBy(*file).text(path))


def refresh_summary_table(spark: SparkSession, root: str, base_path: str,
                          table: str = "cemetery_summary") -> DataFrame:
    """Rebuild the summary into a new folder, then point the table at it.

    The new version is fully written before ``ALTER TABLE ... SET LOCATION``
    switches readers over in one catalog update, so no reader ever sees a
    half-written table; earlier versions stay until cleaned up separately.
    """
    import uuid
    t = Tables(spark, root)
    summary = summarize_cemeteries(t.cemeteries, t.sections, t.plots, t.burials, t.persons)
    version = f"{base_path.rstrip('/')}/version={uuid.uuid4().hex}"
    summary.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
    return spark.table(table)


def cemetery_summary_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_summary_table(spark, root, scratch_path(spark, "cemetery_summary"))


def boundary_export_skips(spark: SparkSession, root: str) -> DataFrame:
    """Sections left out of the GeoJSON export, with the failed check."""
    return skipped_sections(Tables(spark, root).sections)
