"""Record views: wide burial records, coordinates, media targets, persons, links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.functions.dates import precision_bounds
from gravewise.session import materialize
from gravewise.sources.tables import Tables


def plot_cemetery(plots: DataFrame, sections: DataFrame) -> DataFrame:
    """(plot_id, cemetery_id) for plots whose section exists."""
    return (plots.select("plot_id", "section_id")
            .join(sections.select("section_id", "cemetery_id"), "section_id")
            .select("plot_id", "cemetery_id"))


def wide_burials(burials, persons, plots, sections, cemeteries, headstones) -> DataFrame:
    return (burials.select("burial_id", "person_id", "plot_id", "headstone_id", "interment_date")
            .join(persons.select("person_id", F.concat_ws(" ", F.trim("given_names"),
                                                          F.trim("family_name")).alias("full_name"),
                                 "death_date"), "person_id")
            .join(plots.select("plot_id", "plot_code", "section_id"), "plot_id")
            .join(sections.select("section_id", "cemetery_id",
                                  F.col("name").alias("section_name")), "section_id")
            .join(cemeteries.select("cemetery_id", F.col("name").alias("cemetery_name")),
                  "cemetery_id")
            .join(headstones.select(F.col("headstone_id").alias("h_id"), "inscription_text"),
                  F.col("headstone_id") == F.col("h_id"), "left")
            .select("burial_id", "person_id", "full_name", "death_date", "interment_date",
                    "plot_id", "plot_code", "section_name", "cemetery_id", "cemetery_name",
                    F.col("h_id").alias("headstone_id"), "inscription_text"))


def burial_details(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wide_burials(t.burials, t.persons, t.plots, t.sections, t.cemeteries, t.headstones)


BURIAL_DETAILS_SQL = """
select b.burial_id, b.person_id, concat_ws(' ', trim(p.given_names), trim(p.family_name)) as full_name,
  p.death_date, b.interment_date, b.plot_id, pl.plot_code, s.name as section_name, c.cemetery_id,
  c.name as cemetery_name, h.headstone_id, h.inscription_text
from burials b join persons p on p.person_id = b.person_id join plots pl on pl.plot_id = b.plot_id
join sections s on s.section_id = pl.section_id join cemeteries c on c.cemetery_id = s.cemetery_id
left join headstones h on h.headstone_id = b.headstone_id
"""


def best_coordinates(burials, headstones, plots, sections, cemeteries) -> DataFrame:
    """Headstone position, else plot position, else cemetery centroid."""
    b = (burials.select("burial_id", "plot_id", "headstone_id")
         .join(headstones.select(F.col("headstone_id"), F.col("latitude").alias("h_lat"),
                                 F.col("longitude").alias("h_lng")), "headstone_id", "left")
         .join(plots.select("plot_id", "section_id", F.col("lat").alias("p_lat"),
                            F.col("lng").alias("p_lng")), "plot_id", "left")
         .join(sections.select("section_id", "cemetery_id"), "section_id", "left")
         .join(cemeteries.select("cemetery_id", F.col("lat").alias("c_lat"),
                                 F.col("lng").alias("c_lng")), "cemetery_id", "left"))
    h_ok = F.col("h_lat").isNotNull() & F.col("h_lng").isNotNull()
    p_ok = F.col("p_lat").isNotNull() & F.col("p_lng").isNotNull()
    c_ok = F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull()
    return b.select(
        "burial_id",
        F.when(h_ok, F.col("h_lat")).when(p_ok, F.col("p_lat")).when(c_ok, F.col("c_lat")).alias("lat"),
        F.when(h_ok, F.col("h_lng")).when(p_ok, F.col("p_lng")).when(c_ok, F.col("c_lng")).alias("lng"),
        F.when(h_ok, "headstone").when(p_ok, "plot").when(c_ok, "cemetery").alias("source"),
        "cemetery_id")


def grave_locations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return best_coordinates(t.burials, t.headstones, t.plots, t.sections, t.cemeteries) \
        .drop("cemetery_id")


GRAVE_LOCATIONS_SQL = """
select b.burial_id,
  case when h.latitude is not null and h.longitude is not null then h.latitude
       when p.lat is not null and p.lng is not null then p.lat
       when c.lat is not null and c.lng is not null then c.lat end as lat,
  case when h.latitude is not null and h.longitude is not null then h.longitude
       when p.lat is not null and p.lng is not null then p.lng
       when c.lat is not null and c.lng is not null then c.lng end as lng,
  case when h.latitude is not null and h.longitude is not null then 'headstone'
       when p.lat is not null and p.lng is not null then 'plot'
       when c.lat is not null and c.lng is not null then 'cemetery' end as source
from burials b left join headstones h on h.headstone_id = b.headstone_id
left join plots p on p.plot_id = b.plot_id left join sections s on s.section_id = p.section_id
left join cemeteries c on c.cemetery_id = s.cemetery_id
"""

ENTITY_TYPES = ("headstone", "burial", "cemetery", "person")


def entity_keys(headstones, burials, cemeteries, persons, plots, sections) -> DataFrame:
    """(entity_type, entity_id, cemetery_id) for every attachable record.

    One union of all targets lets media resolve with a single equi-join on
    (type, id) instead of one join per target table.
    """
    pc = plot_cemetery(plots, sections)
    burial_cem = burials.select("burial_id", "person_id", "plot_id").join(pc, "plot_id", "left")
    first_burial = (burial_cem.groupBy("person_id")
                    .agg(F.min_by("cemetery_id", "burial_id").alias("cemetery_id")))
    return (cemeteries.select(F.lit("cemetery").alias("entity_type"),
                              F.col("cemetery_id").alias("entity_id"), "cemetery_id")
            .unionByName(headstones.select(F.lit("headstone").alias("entity_type"),
                                           F.col("headstone_id").alias("entity_id"), "plot_id")
                         .join(pc, "plot_id", "left").drop("plot_id"))
            .unionByName(burial_cem.select(F.lit("burial").alias("entity_type"),
                                           F.col("burial_id").alias("entity_id"), "cemetery_id"))
            .unionByName(persons.select(F.lit("person").alias("entity_type"),
                                        F.col("person_id").alias("entity_id"))
                         .join(first_burial.withColumnRenamed("person_id", "entity_id"),
                               "entity_id", "left")))


def resolve_media(media, keys: DataFrame) -> DataFrame:
    m = media.select("media_id", F.lower(F.trim("entity_type")).alias("entity_type"),
                     "entity_id")
    k = keys.withColumn("found", F.lit(True))
    return (m.join(k, ["entity_type", "entity_id"], "left")
            .select("media_id", "entity_type", "entity_id",
                    F.coalesce("found", F.lit(False)).alias("found"), "cemetery_id"))


def media_by_entity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    keys = entity_keys(t.headstones, t.burials, t.cemeteries, t.persons, t.plots, t.sections)
    return resolve_media(t.media_attachments, keys)


MEDIA_BY_ENTITY_SQL = """
with pc as (select p.plot_id, s.cemetery_id from plots p join sections s on s.section_id = p.section_id),
bc as (select b.burial_id, b.person_id, pc.cemetery_id from burials b left join pc on pc.plot_id = b.plot_id),
keys as (
  select 'cemetery' as entity_type, cemetery_id as entity_id, cemetery_id from cemeteries
  union all select 'headstone', h.headstone_id, pc.cemetery_id from headstones h left join pc on pc.plot_id = h.plot_id
  union all select 'burial', burial_id, cemetery_id from bc
  union all select 'person', p.person_id, f.cemetery_id from persons p
    left join (select person_id, arg_min(cemetery_id, burial_id) as cemetery_id from bc group by person_id) f
    on f.person_id = p.person_id)
select m.media_id, lower(trim(m.entity_type)) as entity_type, m.entity_id, k.entity_id is not null as found, k.cemetery_id
from media_attachments m left join keys k on k.entity_type = lower(trim(m.entity_type)) and k.entity_id = m.entity_id
"""


def missing_targets(media, headstones, burials, cemeteries, persons) -> DataFrame:
    keys = (headstones.select(F.lit("headstone").alias("t"), F.col("headstone_id").alias("entity_id"))
            .unionByName(burials.select(F.lit("burial").alias("t"), F.col("burial_id").alias("entity_id")))
            .unionByName(cemeteries.select(F.lit("cemetery").alias("t"),
                                           F.col("cemetery_id").alias("entity_id")))
            .unionByName(persons.select(F.lit("person").alias("t"), F.col("person_id").alias("entity_id"))))
    m = media.select("media_id", "entity_type", "entity_id",
                     F.lower(F.trim("entity_type")).alias("t"))
    return (m.join(keys, ["t", "entity_id"], "left_anti")
            .select("media_id", "entity_type", "entity_id",
                    F.when(F.col("t").isin(*ENTITY_TYPES), "missing_target")
                    .otherwise("unknown_type").alias("reason")))


def orphan_media(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missing_targets(t.media_attachments, t.headstones, t.burials, t.cemeteries, t.persons)


ORPHAN_MEDIA_SQL = """
select media_id, entity_type, entity_id,
  case when lower(trim(entity_type)) in ('headstone', 'burial', 'cemetery', 'person') then 'missing_target'
       else 'unknown_type' end as reason
from media_attachments m
where not exists (
  select 1 from (select 'headstone' as t, headstone_id as id from headstones
                 union all select 'burial', burial_id from burials
                 union all select 'cemetery', cemetery_id from cemeteries
                 union all select 'person', person_id from persons) k
  where k.t = lower(trim(m.entity_type)) and k.id = m.entity_id)
"""


def live_person_records(persons: DataFrame) -> DataFrame:
    return (persons.filter(F.col("merge_into_id").isNull() & F.col("deleted_at").isNull())
            .select("person_id", "given_names", "family_name", "findagrave_id"))


def live_persons(spark: SparkSession, root: str) -> DataFrame:
    return live_person_records(Tables(spark, root).persons)


LIVE_PERSONS_SQL = """
select person_id, given_names, family_name, findagrave_id from persons
where merge_into_id is null and deleted_at is null
"""


def date_ranges(persons: DataFrame) -> DataFrame:
    blo, bhi = precision_bounds("birth_date", "birth_date_precision")
    dlo, dhi = precision_bounds("death_date", "death_date_precision")
    return persons.select("person_id", blo.alias("birth_lo"), bhi.alias("birth_hi"),
                          dlo.alias("death_lo"), dhi.alias("death_hi"))


def person_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    return date_ranges(Tables(spark, root).persons)


PERSON_DATE_RANGES_SQL = """
select person_id,
  case when birth_date is null then null when birth_date_precision = 'exact' then birth_date
       when birth_date_precision in ('year', 'decade') then make_date(year(birth_date), 1, 1) end as birth_lo,
  case when birth_date is null then null when birth_date_precision = 'exact' then birth_date
       when birth_date_precision = 'year' then make_date(year(birth_date), 12, 31)
       when birth_date_precision = 'decade' then make_date(year(birth_date) + 9, 12, 31) end as birth_hi,
  case when death_date is null then null when death_date_precision = 'exact' then death_date
       when death_date_precision in ('year', 'decade') then make_date(year(death_date), 1, 1) end as death_lo,
  case when death_date is null then null when death_date_precision = 'exact' then death_date
       when death_date_precision = 'year' then make_date(year(death_date), 12, 31)
       when death_date_precision = 'decade' then make_date(year(death_date) + 9, 12, 31) end as death_hi
from persons
"""


def visible_links(links: DataFrame) -> DataFrame:
    """Links shown by default, each banded by confidence."""
    conf = F.col("confidence")
    hidden = F.col("evidence_source").eqNullSafe("ml_inferred") & F.coalesce(conf < 0.5, F.lit(False))
    band = (F.when(conf.isNull(), None).when(conf == 1.0, "documented")
            .when(conf < 0.6, "guess").otherwise("probable"))
    return (links.filter(~hidden)
            .select("link_id", "person_a_id", "person_b_id", "relationship_type", "confidence",
                    band.alias("band")))


def link_view(spark: SparkSession, root: str) -> DataFrame:
    return visible_links(Tables(spark, root).genealogy_links)


LINK_VIEW_SQL = """
select link_id, person_a_id, person_b_id, relationship_type, confidence,
  case when confidence is null then null when confidence = 1.0 then 'documented'
       when confidence < 0.6 then 'guess' else 'probable' end as band
from genealogy_links
where not (coalesce(evidence_source, '') = 'ml_inferred' and coalesce(confidence < 0.5, false))
"""


def links_repeated(links: DataFrame) -> DataFrame:
    return (links.groupBy("person_a_id", "person_b_id")
            .agg(F.count("*").alias("n_links"),
                 F.sort_array(F.collect_set("relationship_type")).alias("types"))
            .filter(F.col("n_links") >= 2))


def duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    return links_repeated(Tables(spark, root).genealogy_links)


DUPLICATE_LINKS_SQL = """
select person_a_id, person_b_id, count(*) as n_links, list_sort(list(distinct relationship_type)) as types
from genealogy_links group by all having count(*) >= 2
"""


def findagrave_conflicts(persons: DataFrame) -> DataFrame:
    """Persons sharing a memorial id, with the attributes that disagree.

    Distinct counts with null as a value: ``count_distinct`` plus one when a
    null occurs.
    """
    attrs = ["given_names", "family_name", "birth_date", "death_date"]

    def n_values(c):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))

    g = (persons.filter(F.col("findagrave_id").isNotNull())
         .groupBy("findagrave_id")
         .agg(F.count("*").alias("n_persons"), *[n_values(c).alias(f"_{c}") for c in attrs])
         .filter(F.col("n_persons") >= 2))
    conflicting = F.filter(
        F.array(*[F.when(F.col(f"_{c}") > 1, F.lit(c)) for c in attrs]), lambda x: x.isNotNull())
    return g.select("findagrave_id", "n_persons", conflicting.alias("conflicting"))


def source_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return findagrave_conflicts(Tables(spark, root).persons)


SOURCE_CONFLICTS_SQL = """
select findagrave_id, n_persons, list_filter([
  case when g > 1 then 'given_names' end, case when f > 1 then 'family_name' end,
  case when b > 1 then 'birth_date' end, case when d > 1 then 'death_date' end], lambda x: x is not null) as conflicting
from (select findagrave_id, count(*) as n_persons,
        count(distinct given_names) + max((given_names is null)::int) as g,
        count(distinct family_name) + max((family_name is null)::int) as f,
        count(distinct birth_date) + max((birth_date is null)::int) as b,
        count(distinct death_date) + max((death_date is null)::int) as d
      from persons where findagrave_id is not null group by findagrave_id having count(*) >= 2)
"""


def sections_with_defaults(cemeteries: DataFrame, sections: DataFrame) -> DataFrame:
    stored = sections.select("section_id", "cemetery_id", "name", F.lit(False).alias("synthetic"))
    missing = (cemeteries.select("cemetery_id")
               .join(sections.select("cemetery_id"), "cemetery_id", "left_anti")
               .select(F.lit(None).cast("long").alias("section_id"), "cemetery_id",
                       F.lit("__default__").alias("name"), F.lit(True).alias("synthetic")))
    return stored.unionByName(missing)


def default_sections(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sections_with_defaults(t.cemeteries, t.sections)


DEFAULT_SECTIONS_SQL = """
select section_id, cemetery_id, name, false as synthetic from sections
union all
select null, cemetery_id, '__default__', true from cemeteries c
where not exists (select 1 from sections s where s.cemetery_id = c.cemetery_id)
"""

# Spellings of one faith that count together: every key on the left maps to
# the canonical group on the right.
DENOMINATION_SYNONYMS = {
    "catholic": "catholic",
    "roman catholic": "catholic",
    "rc": "catholic",
    "katholisch": "catholic",
    "catholique": "catholic",
}


def canonical_denomination(x, synonyms: dict[str, str] | None = None):
    syn = synonyms or DENOMINATION_SYNONYMS
    key = F.lower(F.regexp_replace(F.regexp_replace(x, r"^\s+|\s+$", ""), r"\s+", " "))
    lookup = F.create_map(*[F.lit(v) for kv in syn.items() for v in kv])
    return F.when(key.isNull() | (key == ""), None).otherwise(F.coalesce(lookup[key], key))


def denomination_groups(spark: SparkSession, root: str) -> DataFrame:
    c = Tables(spark, root).cemeteries
    return c.select("cemetery_id", "denomination",
                    canonical_denomination(F.col("denomination")).alias("canonical"))


DENOMINATION_GROUPS_SQL = """
select cemetery_id, denomination,
  case when k is null or k = '' then null
       when k in ('catholic', 'roman catholic', 'rc', 'katholisch', 'catholique') then 'catholic' else k end as canonical
from (select *, lower(regexp_replace(regexp_replace(denomination, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) as k
      from cemeteries)
"""


def unique_slugs(cemeteries: DataFrame, max_len: int = 120) -> DataFrame:
    """(cemetery_id, slug): names in URL form; the second of a name ends in ``-2``, and so on.

    Long names may still be equal once they are cut to make room for their number;
    the later one then takes the next number, until no two slugs are equal.
    """
    from pyspark.sql import Window

    from gravewise.functions.text import slug_base
    b = cemeteries.select("cemetery_id", slug_base(F.col("name"), max_len).alias("base"))
    # A number is passed over where another cemetery's own name ends in it ("St Mary 2").
    number = F.regexp_extract("base", r"-([1-9]\d{0,8})$", 1)
    own = (b.filter(number != "").select(F.regexp_replace("base", r"-\d+$", "").alias("base"),
                                         number.cast("int").alias("k"))
           .groupBy("base").agg(F.collect_set("k").alias("used")))
    n = F.row_number().over(Window.partitionBy("base").orderBy("cemetery_id"))
    free = F.array_except(F.sequence(F.lit(2), F.col("n") + F.size("used") + 1), "used")
    b = b.withColumn("n", n).join(own, "base", "left").withColumn(
        "n", F.when((F.col("n") > 1) & F.col("used").isNotNull(), F.get(free, F.col("n") - 2)).otherwise(F.col("n")))
    suffix = F.concat(F.lit("-"), F.col("n").cast("string"))
    slug = F.when(F.col("n") == 1, F.col("base")).otherwise(
        F.concat(F.expr(f"substring(base, 1, {max_len} - length(concat('-', cast(n as string))))"),
                 suffix))
    later = F.row_number().over(Window.partitionBy("slug").orderBy("n", "cemetery_id")) > 1
    while True:
        b = (b.select("cemetery_id", "base", "n").withColumn("slug", slug).withColumn("later", later)
             .transform(materialize))
        if b.filter("later").isEmpty():
            return b.select("cemetery_id", "slug")
        b = b.withColumn("n", F.col("n") + F.col("later").cast("int"))


def cemetery_slugs(spark: SparkSession, root: str) -> DataFrame:
    return unique_slugs(Tables(spark, root).cemeteries)


CEMETERY_SLUGS_SQL = """
with b as (
  select cemetery_id, case when coalesce(s, '') = '' then 'cemetery' else s end as base from (
    select cemetery_id, regexp_replace(left(regexp_replace(regexp_replace(lower(name), '[^a-z0-9]+', '-', 'g'),
      '^-+|-+$', '', 'g'), 120), '-+$', '') as s from cemeteries)),
o as (select regexp_replace(base, '-\\d+$', '') as base,
        list(distinct cast(regexp_extract(base, '-([1-9]\\d{0,8})$', 1) as int)) as used
      from b where regexp_matches(base, '-[1-9]\\d{0,8}$') group by 1),
r as (select *, row_number() over (partition by base order by cemetery_id) as i from b),
k as (select cemetery_id, base, case when i > 1 and used is not null
        then list_filter(range(2, i + len(used) + 2), lambda x: not list_contains(used, x))[i - 1] else i end as n
      from r left join o using (base))
select cemetery_id, case when n = 1 then base else left(base, 120 - length('-' || n)) || '-' || n end as slug from k
"""

def passable_paths(paths: DataFrame) -> DataFrame:
    """Walkways recorded as passable for wheelchairs."""
    return paths.filter("accessible").select("path_id", "cemetery_id", "name", "surface", "width_m")


def accessible_paths(spark: SparkSession, root: str) -> DataFrame:
    """The step-free map's walkways, with surface and width as recorded."""
    return passable_paths(Tables(spark, root).paths)


ACCESSIBLE_PATHS_SQL = "select path_id, cemetery_id, name, surface, width_m from paths where accessible"

_ROW = r"(?i)(?<![\p{L}\p{N}_])row\s*(\d+)"
_LOT = r"(?i)(?<![\p{L}\p{N}_])lot\s*(\d+)"
_SPACE = r"(?i)(?<![\p{L}\p{N}_])space\s*(\d+)"
_COMPACT = r"(?i)(?<![\p{L}\p{N}_])r(\d+)-l(\d+)-s(\d+)(?![\p{L}\p{N}_])"


def parse_plot_codes(plots: DataFrame) -> DataFrame:
    code = F.col("plot_code")

    def part(word_rx, idx):
        return F.coalesce(F.nullif(F.regexp_extract(code, word_rx, 1), F.lit("")),
                          F.nullif(F.regexp_extract(code, _COMPACT, idx), F.lit("")))
    r, lt, sp = part(_ROW, 1), part(_LOT, 2), part(_SPACE, 3)
    return plots.select("plot_id", "plot_code", r.alias("row_no"), lt.alias("lot_no"),
                        sp.alias("space_no"),
                        (r.isNotNull() & lt.isNotNull() & sp.isNotNull()).alias("parsed"))


def plot_code_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_plot_codes(Tables(spark, root).plots)


# Role grants used when none are given: (role, section_id).
DEFAULT_GRANTS = (("groundskeeper", 101), ("groundskeeper", 102), ("registrar", 101),
                  ("registrar", 150), ("registrar", 200))


def plots_for_roles(plots: DataFrame, grants) -> DataFrame:
    """Left-semi style restriction: a plot appears once per role granted its section.

    The grants list is a parameter of bounded size, so it is broadcast.
    """
    spark = plots.sparkSession
    g = spark.createDataFrame(list(grants), "role string, section_id long").distinct()
    return (plots.select("plot_id", "section_id")
            .join(F.broadcast(g), "section_id")
            .select("role", "plot_id", "section_id"))


def section_access(spark: SparkSession, root: str, grants=DEFAULT_GRANTS) -> DataFrame:
    return plots_for_roles(Tables(spark, root).plots, grants)


# Cache lifetime in seconds per page kind; other kinds get DEFAULT_TTL_S.
PAGE_TTL_S = {"plot": 3600, "search": 7200, "cemetery": 86400, "map_tile": 86400}
DEFAULT_TTL_S = 600


def cache_lifetimes(hits: DataFrame, ttl: dict[str, int] | None = None,
                    default: int = DEFAULT_TTL_S) -> DataFrame:
    table = F.create_map(*[F.lit(v) for kv in (ttl or PAGE_TTL_S).items() for v in kv])
    ttl_s = F.coalesce(table[F.col("page_kind")], F.lit(default)).cast("int")
    return (hits.select("hit_id", "page_kind", "ts").dropDuplicates(["hit_id"])
            .withColumn("ttl_s", ttl_s)
            .select("hit_id", "page_kind", "ttl_s",
                    (F.col("ts") + F.make_dt_interval(secs=F.col("ttl_s"))).alias("expires_at")))


def hit_cache_ttl(spark: SparkSession, root: str) -> DataFrame:
    return cache_lifetimes(Tables(spark, root).portal_hits)


HIT_CACHE_TTL_SQL = """
select hit_id, page_kind, ttl_s, ts + to_seconds(ttl_s) as expires_at from (
  select distinct on (hit_id) hit_id, page_kind, ts,
    case page_kind when 'plot' then 3600 when 'search' then 7200 when 'cemetery' then 86400
                   when 'map_tile' then 86400 else 600 end as ttl_s
  from portal_hits)
"""
