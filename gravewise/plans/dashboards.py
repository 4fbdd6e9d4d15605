"""Operator dashboards: per-cemetery summaries, inventory roll-ups, capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.sources.tables import Tables


def buried_persons(sections: DataFrame, plots: DataFrame, burials: DataFrame,
                   persons: DataFrame) -> DataFrame:
    """(cemetery_id, person_id, death_date) for every burial whose person, plot
    and section exist.  Persons are joined as a whole, merged or deleted ones
    included."""
    return (burials.select("person_id", "plot_id")
            .join(persons.select("person_id", "death_date"), "person_id")
            .join(plots.select("plot_id", "section_id"), "plot_id")
            .join(sections.select("section_id", "cemetery_id"), "section_id")
            .select("cemetery_id", "person_id", "death_date"))


def summarize_cemeteries(cemeteries: DataFrame, sections: DataFrame, plots: DataFrame,
                         burials: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per open cemetery: distinct deceased persons and latest death date.

    The burial side is aggregated to one row per cemetery before it meets the
    cemetery dimension, so the final left join is tiny whatever the data size.
    """
    per_cemetery = (buried_persons(sections, plots, burials, persons)
                    .groupBy("cemetery_id")
                    .agg(F.count_distinct("person_id").alias("deceased"),
                         F.max("death_date").alias("latest_death")))
    return (cemeteries.filter(F.col("is_open"))
            .select("cemetery_id", "name")
            .join(per_cemetery, "cemetery_id", "left")
            .select("cemetery_id", "name",
                    F.coalesce("deceased", F.lit(0)).cast("long").alias("deceased"),
                    "latest_death"))


def cemetery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flagship dashboard: deceased count and latest death per open cemetery."""
    t = Tables(spark, root)
    return summarize_cemeteries(t.cemeteries, t.sections, t.plots, t.burials, t.persons)


CEMETERY_SUMMARY_SQL = """
select c.cemetery_id, c.name, count(distinct p.person_id) as deceased,
       max(p.death_date) as latest_death
from cemeteries c
left join (select s.cemetery_id, pe.person_id, pe.death_date
           from burials b join persons pe on pe.person_id = b.person_id
           join plots pl on pl.plot_id = b.plot_id
           join sections s on s.section_id = pl.section_id) p
  on p.cemetery_id = c.cemetery_id
where c.is_open
group by c.cemetery_id, c.name
"""


def burials_per_plot(burials: DataFrame) -> DataFrame:
    """(plot_id, burials): partial counts are combined map-side before the shuffle."""
    return burials.groupBy("plot_id").agg(F.count("*").alias("burials"))


def inventory_rollup(plots: DataFrame, sections: DataFrame, burials: DataFrame) -> DataFrame:
    """Plots, capacity, burials and occupancy rolled up cemetery > section > type.

    ``rollup`` computes all four grouping levels from one scan and one shuffle;
    ``grouping_id`` tells a rolled-up null from a stored null.
    """
    per_plot = (plots.select("plot_id", "section_id", "plot_type",
                             F.coalesce("capacity", F.lit(1)).alias("cap"))
                .join(sections.select("section_id", "cemetery_id"), "section_id")
                .join(burials_per_plot(burials), "plot_id", "left")
                .withColumn("burials", F.coalesce("burials", F.lit(0))))
    gid = F.grouping_id("cemetery_id", "section_id", "plot_type")
    out = (per_plot.rollup("cemetery_id", "section_id", "plot_type")
           .agg(gid.alias("gid"),
                F.count("*").alias("plots"),
                F.sum("cap").cast("long").alias("capacity"),
                F.sum("burials").cast("long").alias("burials"),
                F.count_if(F.col("burials") > 0).alias("occupied")))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return out.select(
        F.col("cemetery_id").cast("long"), F.col("section_id").cast("long"), "plot_type",
        level.cast("int").alias("level"), "plots", "capacity", "burials", "occupied",
        F.when(F.col("capacity") == 0, None)
        .otherwise(F.col("burials") / F.col("capacity")).alias("occupancy"))


def asset_dashboard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory_rollup(t.plots, t.sections, t.burials)


ASSET_DASHBOARD_SQL = """
with p as (
  select pl.plot_id, pl.section_id, pl.plot_type, coalesce(pl.capacity, 1) as cap, s.cemetery_id,
         coalesce(b.n, 0) as burials
  from plots pl join sections s on s.section_id = pl.section_id
  left join (select plot_id, count(*) as n from burials group by plot_id) b on b.plot_id = pl.plot_id)
select cemetery_id, section_id, plot_type,
  case grouping(cemetery_id, section_id, plot_type) when 0 then 0 when 1 then 1 when 3 then 2 else 3 end as level,
  count(*) as plots, sum(cap) as capacity, sum(burials) as burials, count(*) filter (where burials > 0) as occupied,
  case when sum(cap) = 0 then null else sum(burials) / sum(cap) end as occupancy
from p group by rollup(cemetery_id, section_id, plot_type)
"""


def over_capacity(plots: DataFrame, burials: DataFrame) -> DataFrame:
    """Plots holding more burials than capacity, or available although occupied."""
    p = (plots.select("plot_id", F.coalesce("capacity", F.lit(1)).alias("capacity"),
                      "available")
         .join(burials_per_plot(burials), "plot_id", "left")
         .withColumn("burials", F.coalesce("burials", F.lit(0)).cast("long")))
    reason = (F.when(F.col("burials") > F.col("capacity"), "over_capacity")
              .when(F.coalesce(F.col("available"), F.lit(False)) & (F.col("burials") > 0),
                    "available_but_occupied"))
    return (p.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("plot_id", F.col("capacity").cast("int"), "burials", "available", "reason"))


def capacity_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return over_capacity(t.plots, t.burials)


CAPACITY_CHECK_SQL = """
select * from (
  select p.plot_id, coalesce(p.capacity, 1) as capacity, coalesce(b.n, 0) as burials, p.available,
    case when coalesce(b.n, 0) > coalesce(p.capacity, 1) then 'over_capacity'
         when p.available and coalesce(b.n, 0) > 0 then 'available_but_occupied' end as reason
  from plots p left join (select plot_id, count(*) as n from burials group by plot_id) b on b.plot_id = p.plot_id)
where reason is not null
"""


def recount_photos(headstones: DataFrame, media: DataFrame) -> DataFrame:
    photos = (media.filter((F.col("entity_type") == "headstone") & (F.col("media_type") == "photo"))
              .groupBy(F.col("entity_id").alias("headstone_id"))
              .agg(F.count("*").alias("photo_count"), F.max("taken_date").alias("last_photo")))
    h = (headstones.select("headstone_id", F.col("has_photo").alias("stored_has"),
                           F.col("photo_count").alias("stored_count"))
         .join(photos, "headstone_id", "left")
         .withColumn("photo_count", F.coalesce("photo_count", F.lit(0)).cast("long"))
         .withColumn("has_photo", F.col("photo_count") > 0))
    drift = (F.col("stored_has").isNull() | F.col("stored_count").isNull()
             | (F.col("stored_has") != F.col("has_photo"))
             | (F.col("stored_count") != F.col("photo_count")))
    return h.select("headstone_id", "has_photo", "photo_count", "last_photo",
                    drift.alias("drift"))


def photo_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recount_photos(t.headstones, t.media_attachments)


PHOTO_COUNTS_SQL = """
select h.headstone_id, coalesce(m.n, 0) > 0 as has_photo, coalesce(m.n, 0) as photo_count, m.last_photo,
  (h.has_photo is null or h.photo_count is null or h.has_photo <> (coalesce(m.n, 0) > 0)
   or h.photo_count <> coalesce(m.n, 0)) as drift
from headstones h left join (
  select entity_id, count(*) as n, max(taken_date) as last_photo from media_attachments
  where entity_type = 'headstone' and media_type = 'photo' group by entity_id) m on m.entity_id = h.headstone_id
"""


def headstones_shared(burials: DataFrame) -> DataFrame:
    return (burials.filter(F.col("headstone_id").isNotNull())
            .groupBy("headstone_id")
            .agg(F.count("*").alias("n_burials"),
                 F.sort_array(F.collect_list("burial_id")).alias("burial_ids"),
                 F.count_distinct("person_id").alias("n_persons"))
            .filter(F.col("n_burials") >= 2))


def shared_headstones(spark: SparkSession, root: str) -> DataFrame:
    return headstones_shared(Tables(spark, root).burials)


SHARED_HEADSTONES_SQL = """
select headstone_id, count(*) as n_burials, list_sort(list(burial_id)) as burial_ids,
  count(distinct person_id) as n_persons
from burials where headstone_id is not null group by headstone_id having count(*) >= 2
"""


def repeated_interments(burials: DataFrame) -> DataFrame:
    return (burials.groupBy("person_id", "plot_id")
            .agg(F.count("*").alias("n_burials"),
                 F.min("interment_date").alias("first_interment"),
                 F.max("interment_date").alias("last_interment"))
            .filter(F.col("n_burials") >= 2))


def reinterments(spark: SparkSession, root: str) -> DataFrame:
    return repeated_interments(Tables(spark, root).burials)


REINTERMENTS_SQL = """
select person_id, plot_id, count(*) as n_burials, min(interment_date) as first_interment,
  max(interment_date) as last_interment
from burials group by person_id, plot_id having count(*) >= 2
"""


def ocr_summary(headstones: DataFrame) -> DataFrame:
    """Confidence statistics per (material, condition), with the exact lower median.

    The median is found without holding or sorting a whole group.
    """
    h = headstones.select(F.lower(F.trim("material")).alias("material"),
                          F.lower(F.trim("condition")).alias("condition"),
                          F.col("inscription_confidence").alias("c"))
    keys = ["material", "condition"]
    stats = h.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("c").isNull()).alias("manual"),
        F.avg("c").alias("avg_confidence"),
        F.min("c").alias("min_confidence"),
        F.max("c").alias("max_confidence"))
    median = lower_quantile(h.filter(F.col("c").isNotNull()), keys, "c", 0.5, "median_confidence")
    return (stats.join(median, [stats[k].eqNullSafe(median[k]) for k in keys], "left")
            .select(*[stats[k] for k in keys], "n", "manual", "avg_confidence",
                    "min_confidence", "max_confidence", "median_confidence"))


def lower_quantile(df: DataFrame, keys: list[str], value: str, q: float,
                   name: str, step: float = 1 / 4096) -> DataFrame:
    """Exact value at rank ceil(q * m) of each group.

    Values are counted per interval of width ``step`` first; only the distinct
    values of the interval that holds the rank are then put in order.
    """
    from pyspark.sql import Window
    counts = (df.groupBy(*keys, value).agg(F.count("*").alias("_k"))
              .withColumn("_step", F.floor(F.col(value) / step)))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (counts.groupBy(*keys, "_step").agg(F.sum("_k").alias("_n"))
             .withColumns({"_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
                           "_target": F.ceil(F.sum("_n").over(group) * F.lit(q))})
             .filter((F.col("_before") < F.col("_target")) & (F.col("_before") + F.col("_n") >= F.col("_target"))))
    steps = steps.select("_before", "_target", *(F.col(c).alias(f"of_{c}") for c in [*keys, "_step"]))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*keys, "_step"]]
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.join(steps, same)
            .withColumn("_upto", F.col("_before") + F.sum("_k").over(upto))
            .filter((F.col("_upto") >= F.col("_target")) & (F.col("_upto") - F.col("_k") < F.col("_target")))
            .select(*keys, F.col(value).alias(name)))


def ocr_quality(spark: SparkSession, root: str) -> DataFrame:
    return ocr_summary(Tables(spark, root).headstones)


OCR_QUALITY_SQL = """
select lower(trim(material)) as material, lower(trim(condition)) as condition, count(*) as n,
  count(*) filter (where inscription_confidence is null) as manual,
  avg(inscription_confidence) as avg_confidence, min(inscription_confidence) as min_confidence,
  max(inscription_confidence) as max_confidence,
  quantile_disc(inscription_confidence, 0.5) as median_confidence
from headstones group by all
"""


def confidence_quantiles(headstones: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate median and 90th percentile per material (bounded-memory sketch)."""
    h = (headstones.filter(F.col("inscription_confidence").isNotNull())
         .select(F.lower(F.trim("material")).alias("material"), "inscription_confidence"))
    q = F.percentile_approx("inscription_confidence", [0.5, 0.9], accuracy)
    return (h.groupBy("material").agg(F.count("*").alias("n"), q.alias("q"))
            .select("material", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def ocr_confidence_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return confidence_quantiles(Tables(spark, root).headstones)


def top_plots_by_visitors(hits: DataFrame, plots: DataFrame, sections: DataFrame,
                          k: int = 10) -> DataFrame:
    """Ten most visited plots per cemetery.

    Visits are aggregated per plot first; the per-cemetery ``row_number <= k``
    filter lets Spark keep only the k best rows of each group in every partition
    before the window shuffle.
    """
    from pyspark.sql import Window
    per_plot = (hits.filter(F.col("plot_id").isNotNull())
                .groupBy("plot_id")
                .agg(F.count_distinct("visitor_id").alias("visitors"),
                     F.count_distinct("hit_id").alias("hits"))
                .join(plots.select("plot_id", "section_id"), "plot_id")
                .join(sections.select("section_id", "cemetery_id"), "section_id"))
    w = Window.partitionBy("cemetery_id").orderBy(F.desc("visitors"), F.desc("hits"), "plot_id")
    return (per_plot.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("cemetery_id", F.col("rank").cast("int"), "plot_id", "visitors", "hits"))


def plot_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_plots_by_visitors(t.portal_hits, t.plots, t.sections)


PLOT_POPULARITY_SQL = """
select cemetery_id, rank, plot_id, visitors, hits from (
  select s.cemetery_id, h.plot_id, h.visitors, h.hits,
    row_number() over (partition by s.cemetery_id order by h.visitors desc, h.hits desc, h.plot_id) as rank
  from (select plot_id, count(distinct visitor_id) as visitors, count(distinct hit_id) as hits
        from portal_hits where plot_id is not null group by plot_id) h
  join plots p on p.plot_id = h.plot_id join sections s on s.section_id = p.section_id)
where rank <= 10
"""


def daily_visitor_estimates(hits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct visitors per (day, page kind) from an HLL sketch.

    Repeated deliveries of a hit are dropped first so the hit count is exact.
    The sketch keeps exact coupon lists for small groups and bounded memory for
    large ones (relative error about 1 % at lg_k = 14).
    """
    h = (hits.filter(F.col("page_kind").isNotNull())
         .select("hit_id", "visitor_id", "page_kind", F.to_date("ts").alias("day"))
         .dropDuplicates(["hit_id"]))
    return (h.groupBy("day", "page_kind")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_k))
                 .cast("double").alias("visitors_est"),
                 F.count("*").alias("hits")))


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return daily_visitor_estimates(Tables(spark, root).portal_hits)


def queued_maintenance(plots: DataFrame, burials: DataFrame) -> DataFrame:
    from gravewise.operators.ranking import global_row_number
    flagged = (burials.filter(F.col("flagged")).select("plot_id").distinct()
               .withColumn("upcoming", F.lit(True)))
    q = (plots.select("plot_id", "priority", "maintenance_flag")
         .join(flagged, "plot_id", "left")
         .withColumn("upcoming", F.coalesce("upcoming", F.lit(False)))
         .filter(F.col("upcoming") | F.coalesce("maintenance_flag", F.lit(False))))
    ranked = global_row_number(
        q, [F.desc("upcoming"), F.desc_nulls_last("priority"), F.asc("plot_id")], "position")
    return ranked.select("position", "plot_id", "upcoming", F.col("priority").cast("int"))


def maintenance_queue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return queued_maintenance(t.plots, t.burials)


MAINTENANCE_QUEUE_SQL = """
select row_number() over (order by upcoming desc, priority desc nulls last, plot_id) as position,
  plot_id, upcoming, priority from (
  select p.plot_id, p.priority, exists (select 1 from burials b where b.plot_id = p.plot_id and b.flagged) as upcoming,
    p.maintenance_flag from plots p)
where upcoming or coalesce(maintenance_flag, false)
"""


def occupancy_trend(plots: DataFrame, sections: DataFrame, burials: DataFrame) -> DataFrame:
    """Burials per cemetery and interment year, with the running total and the
    share of the cemetery's plot capacity (null capacity counts as 1) it fills.

    The running total is a window over one row per cemetery and year, a table
    far smaller than the burials themselves.
    """
    from pyspark.sql import Window
    pc = plots.select("plot_id", "section_id", F.coalesce("capacity", F.lit(1)).alias("cap")) \
        .join(sections.select("section_id", "cemetery_id"), "section_id")
    capacity = pc.groupBy("cemetery_id").agg(F.sum("cap").cast("long").alias("capacity"))
    per_year = (burials.filter(F.col("interment_date").isNotNull())
                .select("plot_id", F.year("interment_date").alias("year"))
                .join(pc.select("plot_id", "cemetery_id"), "plot_id")
                .groupBy("cemetery_id", "year").agg(F.count("*").alias("burials")))
    w = Window.partitionBy("cemetery_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return (per_year.withColumn("cumulative", F.sum("burials").over(w).cast("long"))
            .join(capacity, "cemetery_id")
            .select("cemetery_id", F.col("year").cast("int"), "burials", "cumulative", "capacity",
                    F.when(F.col("capacity") == 0, None)
                    .otherwise(F.col("cumulative") / F.col("capacity")).alias("fill")))


def cemetery_occupancy_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return occupancy_trend(t.plots, t.sections, t.burials)


CEMETERY_OCCUPANCY_TREND_SQL = """
with pc as (select p.plot_id, coalesce(p.capacity, 1) as cap, s.cemetery_id
            from plots p join sections s on s.section_id = p.section_id),
cap as (select cemetery_id, sum(cap) as capacity from pc group by cemetery_id),
y as (select pc.cemetery_id, year(b.interment_date) as year, count(*) as burials
      from burials b join pc on pc.plot_id = b.plot_id where b.interment_date is not null group by all)
select y.cemetery_id, y.year, y.burials,
  sum(y.burials) over (partition by y.cemetery_id order by y.year) as cumulative, cap.capacity,
  case when cap.capacity = 0 then null
       else sum(y.burials) over (partition by y.cemetery_id order by y.year) / cap.capacity end as fill
from y join cap on cap.cemetery_id = y.cemetery_id
"""
