"""Kinship graph jobs: relatives within n hops, family clusters, merge chains,
inferred links, and the nightly data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.functions.text import collapse_spaces
from gravewise.operators.graph import connected_components, follow_pointers, reachable_within
from gravewise.plans.records import plot_cemetery
from gravewise.session import materialize
from gravewise.sources.tables import Tables


def kin_edges(links: DataFrame) -> DataFrame:
    """Directed edges: a -> b for every link, b -> a too when bidirectional."""
    fwd = links.select(F.col("person_a_id").alias("src"), F.col("person_b_id").alias("dst"))
    back = (links.filter(F.lower(F.trim("direction")) == "bidirectional")
            .select(F.col("person_b_id").alias("src"), F.col("person_a_id").alias("dst")))
    return fwd.unionByName(back).distinct()


def relatives(links: DataFrame, max_hops: int = 3, sources: DataFrame | None = None) -> DataFrame:
    r = reachable_within(kin_edges(links), max_hops, sources)
    return (r.filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.min("hops").alias("hops"))
            .select(F.col("src").alias("person_id"), F.col("dst").alias("relative_id"),
                    F.col("hops").cast("int")))


def kinship_paths(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    return relatives(Tables(spark, root).genealogy_links, max_hops)


KINSHIP_PATHS_SQL = """
with recursive e as (
  select distinct person_a_id as src, person_b_id as dst from genealogy_links
  union select person_b_id, person_a_id from genealogy_links where lower(trim(direction)) = 'bidirectional'),
walk(src, dst, hops) as (
  select src, dst, 1 from e
  union select w.src, e.dst, w.hops + 1 from walk w join e on e.src = w.dst where w.hops < 3)
select src as person_id, dst as relative_id, min(hops) as hops from walk where src <> dst group by all
"""


def family_clusters(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("person_a_id").alias("src"), F.col("person_b_id").alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    cc = connected_components(edges)
    labelled = nodes.join(cc, "node", "left").select(
        F.col("node").alias("person_id"), F.coalesce("component", "node").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return labelled.join(sizes, "component_id").select("person_id", "component_id",
                                                       "component_size")


def family_components(spark: SparkSession, root: str) -> DataFrame:
    return family_clusters(Tables(spark, root).genealogy_links)


FAMILY_COMPONENTS_SQL = """
with recursive e as (
  select person_a_id as s, person_b_id as d from genealogy_links
  union select person_b_id, person_a_id from genealogy_links),
walk(node, comp) as (
  select s, s from e
  union select w.node, e.d from walk w join e on e.s = w.comp),
c as (select node, min(comp) as component_id from walk group by node)
select node as person_id, component_id, count(*) over (partition by component_id) as component_size from c
"""


def relatives_burials(links, burials, plots, sections, person_id: int | None,
                      max_hops: int = 3) -> DataFrame:
    spark = links.sparkSession
    src = spark.createDataFrame([(person_id,)], "src long")
    rel = relatives(links, max_hops, src).filter(F.col("person_id") == F.lit(person_id).cast("long"))
    pc = plot_cemetery(plots, sections)
    return (rel.select("relative_id", "hops")
            .join(burials.select(F.col("person_id").alias("relative_id"), "burial_id", "plot_id"),
                  "relative_id")
            .join(plots.select("plot_id", "lat", "lng"), "plot_id", "left")
            .join(pc, "plot_id", "left")
            .select("relative_id", "hops", "burial_id", "plot_id", "cemetery_id", "lat", "lng"))


def default_person(links: DataFrame) -> int | None:
    """The linked person with the most outgoing links (smallest id on ties); none without links."""
    row = (links.groupBy("person_a_id").count()
           .orderBy(F.desc("count"), "person_a_id").limit(1).first())
    return row and int(row[0])


def relatives_graves(spark: SparkSession, root: str, person_id: int | None = None,
                     max_hops: int = 3) -> DataFrame:
    t = Tables(spark, root)
    pid = default_person(t.genealogy_links) if person_id is None else person_id
    return relatives_burials(t.genealogy_links, t.burials, t.plots, t.sections, pid, max_hops)


def merge_resolution(persons: DataFrame) -> DataFrame:
    return (follow_pointers(persons, "person_id", "merge_into_id")
            .withColumnRenamed("id", "person_id"))


def merge_canonical(spark: SparkSession, root: str) -> DataFrame:
    return merge_resolution(Tables(spark, root).persons)


def person_profiles(persons: DataFrame, burials: DataFrame, links: DataFrame) -> DataFrame:
    """What all records merged into a surviving person say about that person.

    Counts the records, burials and relatives and lists the distinct names.
    Records whose merge chain leads nowhere count for nobody; links among the
    records of one person don't make a relative.
    """
    owner = (merge_resolution(persons).filter(F.col("canonical_id").isNotNull())
             .select("person_id", F.col("canonical_id").alias("owner")).transform(materialize))
    survivors = persons.filter("merge_into_id is null and deleted_at is null").select(F.col("person_id").alias("owner"))
    name = F.concat_ws(" ", *(F.nullif(collapse_spaces(c), F.lit("")) for c in ("given_names", "family_name")))
    records = (persons.select("person_id", F.nullif(name, F.lit("")).alias("name")).join(owner, "person_id")
               .groupBy("owner").agg(F.count("*").alias("n_records"), F.array_sort(F.collect_set("name")).alias("names")))
    buried = burials.select("person_id").join(owner, "person_id").groupBy("owner").agg(F.count("*").alias("n_burials"))
    ends = (links.select("person_a_id", "person_b_id")
            .join(owner.toDF("person_a_id", "a"), "person_a_id").join(owner.toDF("person_b_id", "b"), "person_b_id")
            .filter("a != b").select(F.explode(F.array(F.struct(F.col("a").alias("owner"), F.col("b").alias("other")),
                                                       F.struct(F.col("b").alias("owner"), F.col("a").alias("other"))))
                                     .alias("e")).select("e.*").distinct())
    related = (ends.join(survivors.toDF("other"), "other", "left_semi")
               .groupBy("owner").agg(F.count("*").alias("n_relatives")))
    return (survivors.join(records, "owner").join(buried, "owner", "left").join(related, "owner", "left")
            .select(F.col("owner").alias("person_id"), "n_records", "names",
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_burials", "n_relatives"))))


def merged_person_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return person_profiles(t.persons, t.burials, t.genealogy_links)


MERGED_PERSON_PROFILES_SQL = r"""
with recursive chain(person_id, owner) as (
  select person_id, person_id from persons where merge_into_id is null
  union all select p.person_id, c.owner from persons p join chain c on p.merge_into_id = c.person_id),
s as (select person_id from persons where merge_into_id is null and deleted_at is null),
parts as (
  select person_id, trim(regexp_replace(coalesce(given_names, ''), '\s+', ' ', 'g')) as g,
         trim(regexp_replace(coalesce(family_name, ''), '\s+', ' ', 'g')) as f from persons),
n as (select owner, count(*) as n_records,
        coalesce(list_sort(list(distinct trim(g || ' ' || f)) filter (where g || f <> '')), []) as names
      from chain join parts using (person_id) group by owner),
b as (select owner, count(*) as n from burials join chain using (person_id) group by owner),
l as (select a.owner as a, b.owner as b from genealogy_links
      join chain a on a.person_id = person_a_id join chain b on b.person_id = person_b_id where a.owner <> b.owner),
r as (select a, count(distinct b) as n from (select a, b from l union all select b, a from l)
      where b in (select person_id from s) group by a)
select s.person_id, n_records, names, coalesce(b.n, 0) as n_burials, coalesce(r.n, 0) as n_relatives
from s join n on n.owner = s.person_id left join b on b.owner = s.person_id left join r on r.a = s.person_id
"""


def co_buried_pairs(burials: DataFrame, links: DataFrame) -> DataFrame:
    """Unordered pairs of persons sharing a plot and not linked in either order."""
    bp = burials.select("plot_id", "person_id").distinct()
    pairs = (bp.select("plot_id", F.col("person_id").alias("person_a_id"))
             .join(bp.select("plot_id", F.col("person_id").alias("person_b_id")), "plot_id")
             .filter(F.col("person_a_id") < F.col("person_b_id"))
             .groupBy("person_a_id", "person_b_id")
             .agg(F.min("plot_id").alias("plot_id"), F.count("*").alias("n_plots")))
    linked = links.select(F.least("person_a_id", "person_b_id").alias("person_a_id"),
                          F.greatest("person_a_id", "person_b_id").alias("person_b_id")).distinct()
    return (pairs.join(linked, ["person_a_id", "person_b_id"], "left_anti")
            .select("person_a_id", "person_b_id", "plot_id", "n_plots",
                    F.lit("unknown_relation").alias("relationship_type")))


def same_plot_relations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return co_buried_pairs(t.burials, t.genealogy_links)


SAME_PLOT_RELATIONS_SQL = """
with bp as (select distinct plot_id, person_id from burials),
p as (select a.person_id as person_a_id, b.person_id as person_b_id, min(a.plot_id) as plot_id,
        count(*) as n_plots
      from bp a join bp b on a.plot_id = b.plot_id and a.person_id < b.person_id group by all)
select p.*, 'unknown_relation' as relationship_type from p
where not exists (select 1 from genealogy_links l
  where (l.person_a_id = p.person_a_id and l.person_b_id = p.person_b_id)
     or (l.person_a_id = p.person_b_id and l.person_b_id = p.person_a_id))
"""

QUALITY_CHECKS = ("plot_no_coords", "plot_over_capacity", "burial_missing_person",
                  "burial_missing_plot", "merge_cycle", "merge_dangling", "shared_findagrave",
                  "reinterment", "duplicate_link", "self_link", "orphan_media", "bad_boundary")


def quality_counts(t: Tables) -> DataFrame:
    """Counts for every known data-quality check, 0 included.

    Each check is a small aggregate producing (check_name, n); the unions are
    joined onto the full list of check names so a check with no offenders
    still reports 0.
    """
    from gravewise.plans.dashboards import burials_per_plot
    from gravewise.plans.records import missing_targets
    spark = t.spark
    plots, burials, persons, links = t.plots, t.burials, t.persons, t.genealogy_links

    def count_of(name, df):
        return df.agg(F.count("*").alias("n")).select(F.lit(name).alias("check_name"), "n")

    merges = merge_resolution(persons)
    over = (plots.select("plot_id", F.coalesce("capacity", F.lit(1)).alias("cap"))
            .join(burials_per_plot(burials), "plot_id")
            .filter(F.col("burials") > F.col("cap")))
    shared = (persons.filter(F.col("findagrave_id").isNotNull())
              .groupBy("findagrave_id").agg(F.count("*").alias("k"))
              .filter(F.col("k") > 1).agg(F.sum("k").alias("n"))
              .select(F.lit("shared_findagrave").alias("check_name"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    rein = (burials.groupBy("person_id", "plot_id").agg(F.count("*").alias("k"))
            .filter(F.col("k") > 1).agg(F.sum("k").alias("n"))
            .select(F.lit("reinterment").alias("check_name"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    dup = (links.groupBy("person_a_id", "person_b_id").agg(F.count("*").alias("k"))
           .filter(F.col("k") > 1).agg(F.sum("k").alias("n"))
           .select(F.lit("duplicate_link").alias("check_name"),
                   F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    parts = [
        count_of("plot_no_coords", plots.filter(F.col("lat").isNull() | F.col("lng").isNull())),
        count_of("plot_over_capacity", over),
        count_of("burial_missing_person",
                 burials.join(persons.select("person_id"), "person_id", "left_anti")),
        count_of("burial_missing_plot",
                 burials.join(plots.select("plot_id"), "plot_id", "left_anti")),
        count_of("merge_cycle", merges.filter(F.col("status") == "cycle")),
        count_of("merge_dangling", merges.filter(F.col("status") == "dangling")),
        shared, rein, dup,
        count_of("self_link", links.filter(F.col("person_a_id") == F.col("person_b_id"))),
        count_of("orphan_media", missing_targets(t.media_attachments, t.headstones, burials,
                                                 t.cemeteries, persons)),
        count_of("bad_boundary", t.sections.filter(F.col("boundary").isNull()
                                                   | (F.size("boundary") < 3))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    names = spark.createDataFrame([(c,) for c in QUALITY_CHECKS], "check_name string")
    return (names.join(out, "check_name", "left")
            .select("check_name", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality_counts(Tables(spark, root))


def implied_links(links: DataFrame) -> DataFrame:
    """Grandparents and siblings that follow from parent links and aren't linked yet."""
    weak = F.col("evidence_source").eqNullSafe("ml_inferred") & F.coalesce(F.col("confidence") < 0.5, F.lit(False))
    parents = (links.filter((F.lower(F.trim("relationship_type")) == "parent_child") & ~weak
                            & (F.col("person_a_id") != F.col("person_b_id")))
               .select(F.col("person_a_id").alias("parent"), F.col("person_b_id").alias("child")).distinct())
    one, two = parents.alias("one"), parents.alias("two")
    grand = (one.join(two, F.col("one.child") == F.col("two.parent"))
             .select(F.col("one.parent").alias("a"), F.col("two.child").alias("b"),
                     F.lit("grandparent_grandchild").alias("relationship_type"), F.lit("a_to_b").alias("direction"))
             .filter("a != b"))
    siblings = (one.join(two, (F.col("one.parent") == F.col("two.parent")) & (F.col("one.child") < F.col("two.child")))
                .select(F.col("one.child").alias("a"), F.col("two.child").alias("b"),
                        F.lit("sibling").alias("relationship_type"), F.lit("bidirectional").alias("direction")))
    linked = links.select(F.least("person_a_id", "person_b_id").alias("low"),
                          F.greatest("person_a_id", "person_b_id").alias("high")).distinct()
    return (grand.unionByName(siblings).groupBy("a", "b", "relationship_type", "direction")
            .agg(F.count("*").alias("n_via"))
            .withColumns({"low": F.least("a", "b"), "high": F.greatest("a", "b")})
            .join(linked, ["low", "high"], "left_anti")
            .select(F.col("a").alias("person_a_id"), F.col("b").alias("person_b_id"), "relationship_type",
                    "direction", "n_via"))


def implied_relations(spark: SparkSession, root: str) -> DataFrame:
    """Missing grandparent and sibling links, proposed for review."""
    return implied_links(Tables(spark, root).genealogy_links)


IMPLIED_RELATIONS_SQL = """
with p as (select distinct person_a_id as a, person_b_id as b from genealogy_links
           where lower(trim(relationship_type)) = 'parent_child' and person_a_id <> person_b_id
             and not (coalesce(evidence_source, '') = 'ml_inferred' and coalesce(confidence < 0.5, false))),
r as (select x.a, y.b, 'grandparent_grandchild' as relationship_type, 'a_to_b' as direction
      from p x join p y on x.b = y.a where x.a <> y.b
      union all select x.b, y.b, 'sibling', 'bidirectional' from p x join p y on x.a = y.a and x.b < y.b)
select a as person_a_id, b as person_b_id, relationship_type, direction, count(*) as n_via from r
where not exists (select 1 from genealogy_links g where (g.person_a_id = r.a and g.person_b_id = r.b)
                                                     or (g.person_a_id = r.b and g.person_b_id = r.a))
group by all
"""
