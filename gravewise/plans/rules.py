"""Configuration-driven rules: feature flags, enum domains, veteran wording,
instalment plans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.functions.text import whole_word_pattern
from gravewise.sources.tables import Tables


@dataclass(frozen=True)
class Flag:
    name: str
    enabled: bool
    cities: tuple[str, ...] = ()
    override: bool | None = None


# Feature flags as configured for the portal: (name, enabled, city list).
DEFAULT_FLAGS = (
    Flag("headstone_ocr", False, ("cairo", "chicago", "oslo")),
    Flag("preview_3d", False, ("chicago", "rotterdam", "seoul")),
    Flag("density_map", True, ()),
    Flag("visit_alert", False, ("beirut", "cairo")),
)

# Cities cleared for beta features (True) or blocked (False).
CITY_SUPPORT = {
    "cairo": True, "chicago": True, "rotterdam": True, "beirut": False,
    "oslo": True, "karachi": False, "seoul": True,
}


def flag_states(hits: DataFrame, flags=DEFAULT_FLAGS,
                support: dict[str, bool] | None = None) -> DataFrame:
    """Per flag and distinct hit city: whether the flag is on, and hits affected.

    Hits are reduced to one row per city first; the flag list (a bounded
    parameter) is then attached with ``explode`` instead of a join.
    """
    support = CITY_SUPPORT if support is None else support
    per_city = (hits.select("hit_id", "city").dropDuplicates(["hit_id"])
                .groupBy("city").agg(F.count("*").alias("hits")))
    flag_structs = F.array(*[
        F.struct(F.lit(f.name).alias("flag"), F.lit(f.enabled).alias("enabled"),
                 F.array(*[F.lit(c) for c in f.cities]).cast("array<string>").alias("cities"),
                 F.lit(f.override).cast("boolean").alias("override"))
        for f in flags])
    sup = F.create_map(*[F.lit(v) for kv in support.items() for v in kv]) if support \
        else F.create_map().cast("map<string,boolean>")
    x = per_city.withColumn("f", F.explode(flag_structs))
    city = F.col("city")
    listed = (city.isNotNull() & F.coalesce(sup[city], F.lit(False))
              & F.array_contains(F.col("f.cities"), city) & F.col("f.enabled"))
    on = (F.when(F.col("f.override").isNotNull(), F.col("f.override"))
          .when(F.size("f.cities") == 0, F.col("f.enabled"))
          .otherwise(F.coalesce(listed, F.lit(False))))
    return x.select(F.col("f.flag").alias("flag"), "city", on.alias("on"), "hits")


def feature_gate(spark: SparkSession, root: str) -> DataFrame:
    return flag_states(Tables(spark, root).portal_hits)


FEATURE_GATE_SQL = """
with c as (select city, count(*) as hits from (select distinct on (hit_id) hit_id, city from portal_hits) group by city),
f as (select * from (values ('headstone_ocr', false, ['cairo', 'chicago', 'oslo']),
                            ('preview_3d', false, ['chicago', 'rotterdam', 'seoul']),
                            ('density_map', true, []::varchar[]),
                            ('visit_alert', false, ['beirut', 'cairo'])) t(flag, enabled, cities)),
s as (select * from (values ('cairo', true), ('chicago', true), ('rotterdam', true), ('beirut', false),
                            ('oslo', true), ('karachi', false), ('seoul', true)) t(city, ok))
select f.flag, c.city,
  case when len(f.cities) = 0 then f.enabled
       else coalesce(c.city is not null and (select ok from s where s.city = c.city) and list_contains(f.cities, c.city)
                     and f.enabled, false) end as on,
  c.hits
from c, f
"""

# Documented value domains of the enumerated columns: (table, column, values).
ENUM_DOMAINS = (
    ("plots", "plot_type", ("single", "double", "family", "columbarium_niche", "mausoleum_crypt")),
    ("headstones", "material", ("granite", "marble", "sandstone", "bronze", "unknown")),
    ("headstones", "condition", ("good", "fair", "poor", "illegible", "missing")),
    ("persons", "birth_date_precision", ("exact", "year", "decade", "unknown")),
    ("persons", "death_date_precision", ("exact", "year", "decade", "unknown")),
    ("persons", "gender", ("M", "F", "X")),
    ("burials", "interment_date_precision", ("exact", "year", "decade", "unknown")),
    ("burials", "burial_type", ("in_ground", "cremation_interment", "entombment", "ossuary")),
    ("genealogy_links", "relationship_type",
     ("parent_child", "spouse", "sibling", "grandparent_grandchild", "step_parent_child",
      "adoptive_parent_child", "guardian_ward", "twin", "unknown_relation")),
    ("genealogy_links", "direction", ("a_to_b", "bidirectional")),
    ("genealogy_links", "evidence_source",
     ("user_submitted", "inscription_parsed", "ml_inferred", "findagrave_import")),
    ("media_attachments", "entity_type", ("headstone", "burial", "cemetery", "person")),
    ("media_attachments", "media_type", ("photo", "document", "audio", "video")),
)


def domain_violations(tables: dict[str, DataFrame], domains=ENUM_DOMAINS) -> DataFrame:
    """Counts of out-of-domain values; each table is scanned once.

    All enumerated columns of a table are unpivoted in one pass (an ``explode``
    of (column, value) pairs), filtered, and counted with map-side combining.
    """
    by_table: dict[str, list] = {}
    for table, column, values in domains:
        by_table.setdefault(table, []).append((column, values))
    parts = []
    for table, cols in by_table.items():
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                     (F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias("bad"))
            for c, vals in cols])
        parts.append(tables[table].select(F.explode(pairs).alias("p"))
                     .filter(F.col("p.bad"))
                     .select(F.lit(table).alias("table_name"), "p.column_name", "p.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("count"))


def enum_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = {d[0] for d in ENUM_DOMAINS}
    return domain_violations({n: getattr(t, n) for n in names})


def enum_violations_sql(domains=ENUM_DOMAINS) -> str:
    parts = []
    for table, column, values in domains:
        vals = ", ".join(f"'{v}'" for v in values)
        parts.append(f"select '{table}' as table_name, '{column}' as column_name, "
                     f"cast({column} as varchar) as value, count(*) as count from {table} "
                     f"where {column} is not null and {column} not in ({vals}) group by {column}")
    return "\nunion all\n".join(parts)


ENUM_VIOLATIONS_SQL = enum_violations_sql()

# Inscription words that mark a veteran, matched as whole words in any case.
VETERAN_WORDS = ("veteran", "sergeant", "corporal", "private", "army", "navy")
BRANCH_WORDS = ("army", "navy")


def veteran_marks(burials: DataFrame, headstones: DataFrame,
                  words=VETERAN_WORDS) -> DataFrame:
    text = F.col("inscription_text")
    inscribed = F.coalesce(text.rlike(whole_word_pattern(words)), F.lit(False))
    branch = F.nullif(F.lower(F.regexp_extract(text, whole_word_pattern(BRANCH_WORDS), 1)),
                      F.lit(""))
    b = (burials.select("burial_id", "veteran", "headstone_id")
         .join(headstones.select("headstone_id", "inscription_text"), "headstone_id", "left"))
    return b.select("burial_id", "veteran", inscribed.alias("inscribed"),
                    (F.coalesce(F.col("veteran"), F.lit(False)) | inscribed).alias("veteran_any"),
                    branch.alias("branch"))


def veteran_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return veteran_marks(t.burials, t.headstones)


# List prices per plot type used to build instalment plans, and the plan length.
PLOT_PRICES = {"single": 1200.00, "double": 2100.00, "family": 4800.00,
               "columbarium_niche": 650.00, "mausoleum_crypt": 9500.00}
DEFAULT_PRICE = 1000.00


def installment_plans(plots: DataFrame, n_installments: int = 12,
                      prices: dict[str, float] | None = None,
                      default_price: float = DEFAULT_PRICE) -> DataFrame:
    """Monthly instalments for every plot sale, starting the month after creation.

    Each plot's price comes from its type (case-insensitive, unknown types take
    the default), is split into equal cent amounts with the last instalment
    taking the rounding remainder, and carries a running balance.  Rows are
    produced with ``explode(sequence)`` per plot, so no shuffle is needed.
    """
    table = F.create_map(*[F.lit(v) for kv in (prices or PLOT_PRICES).items() for v in kv])
    price = F.coalesce(table[F.lower(F.trim("plot_type"))], F.lit(default_price)) \
        .cast("decimal(12,2)")
    p = plots.select("plot_id", F.to_date("created_at").alias("sale_date"), price.alias("total"))
    n = F.lit(n_installments)
    base = F.floor(F.col("total") * 100 / n) / 100
    x = p.withColumn("i", F.explode(F.sequence(F.lit(1), n)))
    amount = F.when(F.col("i") == n, F.col("total") - base * (n - 1)).otherwise(base)
    x = x.withColumn("amount", amount.cast("decimal(12,2)"))
    paid = (F.least(F.col("i"), n - 1) * base
            + F.when(F.col("i") == n, F.col("amount")).otherwise(0)).cast("decimal(12,2)")
    return x.select("plot_id", F.col("i").cast("int").alias("installment_no"),
                    F.add_months("sale_date", F.col("i")).alias("due_date"),
                    "total", "amount", paid.alias("paid_to_date"),
                    (F.col("total") - paid).cast("decimal(12,2)").alias("balance"))


def installment_schedule(spark: SparkSession, root: str) -> DataFrame:
    return installment_plans(Tables(spark, root).plots)
