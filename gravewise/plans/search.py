"""Name and inscription search: trigram name ranking, grave finder, inverted
token index over inscriptions, script detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.functions.text import normalize_name, tokens, trigrams
from gravewise.operators.ranking import global_row_number
from gravewise.plans.records import best_coordinates
from gravewise.session import materialize
from gravewise.sources.tables import Tables

DEFAULT_NAME_QUERY = "Falcor"
DEFAULT_TEXT_QUERY = "corporal navy"
VARIANT_WEIGHT = {"name": 1.0, "maiden": 1.2, "aka": 1.2}


def name_variants() -> Column:
    """Array of (variant, weight) of a person: given+family, given+maiden and each alias.

    Null parts count as empty text; variants empty after normalising are dropped.
    """
    def v(text: Column, kind: str) -> Column:
        return F.struct(normalize_name(text).alias("variant"), F.lit(VARIANT_WEIGHT[kind]).alias("weight"))

    def full(last: str) -> Column:
        return F.concat(F.coalesce("given_names", F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))

    aliases = F.transform(F.coalesce("aka", F.array().cast("array<string>")),
                          lambda a: v(F.coalesce(a, F.lit("")), "aka"))
    return F.filter(F.concat(F.array(v(full("family_name"), "name"), v(full("maiden_name"), "maiden")), aliases),
                    lambda x: x["variant"] != "")


def rank_names(persons: DataFrame, query: str, k: int = 20) -> DataFrame:
    """Top k live persons by best weighted trigram Jaccard against the query.

    A person's variants are scored within its row, so nothing is shuffled but
    the top k of each partition.  Of equal scores the first variant counts.
    """
    from pyspark.sql import Window
    spark = persons.sparkSession
    qn = " ".join(query.split()).lower()
    if not qn:
        return spark.createDataFrame([], "rank int, person_id long, score double, best_variant string")
    grams = sorted({qn[i:i + 3] for i in range(max(len(qn) - 2, 1))})
    wanted = F.array(*map(F.lit, grams))
    live = persons.filter(F.col("merge_into_id").isNull() & F.col("deleted_at").isNull())
    shared = F.transform(F.transform(name_variants(), lambda v: F.struct(
        v["variant"].alias("variant"), v["weight"].alias("weight"), trigrams(v["variant"]).alias("grams"))),
        lambda v: F.struct(v["variant"].alias("variant"), v["weight"].alias("weight"), F.size(v["grams"]).alias("n"),
                           F.size(F.array_intersect(v["grams"], wanted)).alias("both")))
    scored = F.transform(shared, lambda v: F.struct(
        F.negate(v["both"] / (v["n"] + F.lit(len(grams)) - v["both"]) * v["weight"]).alias("minus"),
        v["variant"].alias("variant")))
    order = [F.desc("score"), "person_id"]
    top = (live.select("person_id", F.array_min(scored).alias("b"))
           .select("person_id", F.negate("b.minus").alias("score"), F.col("b.variant").alias("best_variant"))
           .filter(F.col("score") > 0).orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "person_id", "score", "best_variant")


def name_search(spark: SparkSession, root: str, query: str = DEFAULT_NAME_QUERY,
                k: int = 20) -> DataFrame:
    return rank_names(Tables(spark, root).persons, query, k)


def find_graves(t: Tables, query: str, k: int = 20) -> DataFrame:
    ranked = rank_names(t.persons, query, k).transform(materialize)
    theirs = t.burials.join(F.broadcast(ranked.select("person_id")), "person_id", "left_semi")
    locs = best_coordinates(theirs, t.headstones, t.plots, t.sections, t.cemeteries)
    b = theirs.select("burial_id", "person_id").join(locs, "burial_id")
    return (ranked.join(b, "person_id", "left")
            .select("rank", "person_id", "score", "burial_id", "cemetery_id", "lat", "lng",
                    "source"))


def grave_finder(spark: SparkSession, root: str, query: str = DEFAULT_NAME_QUERY,
                 k: int = 20) -> DataFrame:
    return find_graves(Tables(spark, root), query, k)


def inverted_index(headstones: DataFrame) -> DataFrame:
    """(token, headstone_id, tf) over all inscriptions."""
    return (headstones.select("headstone_id", F.explode(tokens(F.col("inscription_text")))
                              .alias("token"))
            .groupBy("token", "headstone_id").agg(F.count("*").alias("tf")))


def inscription_index(spark: SparkSession, root: str) -> DataFrame:
    return inverted_index(Tables(spark, root).headstones)


def search_inscriptions(headstones: DataFrame, query: str) -> DataFrame:
    """Headstones holding every query word, ranked by occurrences of the words.

    The query's tokens are computed by Spark with the same tokenizer; they are
    a list bounded by the query, so they are broadcast against the index.
    """
    spark = headstones.sparkSession
    q = (spark.createDataFrame([(query,)], "q string")
         .select(F.explode(F.array_distinct(tokens(F.col("q")))).alias("token")))
    n_q = q.count()
    if n_q == 0:
        return spark.createDataFrame([], "rank long, headstone_id long, hits long")
    # Only occurrences of query words are aggregated: tokens are matched
    # against the broadcast query words right after they are split out.
    occurrences = (headstones.select("headstone_id",
                                     F.explode(tokens(F.col("inscription_text"))).alias("token"))
                   .join(F.broadcast(q), "token"))
    hits = (occurrences.groupBy("headstone_id")
            .agg(F.count_distinct("token").alias("n_tokens"), F.count("*").alias("hits"))
            .filter(F.col("n_tokens") == n_q)
            .select("headstone_id", "hits"))
    ranked = global_row_number(hits, [F.desc("hits"), F.asc("headstone_id")], "rank")
    return ranked.select("rank", "headstone_id", "hits")


def inscription_search(spark: SparkSession, root: str,
                       query: str = DEFAULT_TEXT_QUERY) -> DataFrame:
    return search_inscriptions(Tables(spark, root).headstones, query)


# Scripts counted, in tie-break order, with their lower-case names.
SCRIPTS = ("Latin", "Cyrillic", "Hebrew", "Arabic", "Devanagari", "Han", "Greek")


def dominant_script(headstones: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("inscription_text"), F.lit(""))
    counts = [F.regexp_count(text, F.lit(f"[\\p{{L}}&&\\p{{Is{s}}}]")).alias(s) for s in SCRIPTS]
    x = headstones.select("headstone_id", *counts)
    n = sum((F.col(s) for s in SCRIPTS[1:]), F.col(SCRIPTS[0]))
    best = F.greatest(*[F.col(s) for s in SCRIPTS])
    pick = F.when(best == 0, F.lit("unknown"))
    for s in SCRIPTS:
        pick = pick.when(F.col(s) == best, F.lit(s.lower()))
    used = sum((F.when(F.col(s) > 0, 1).otherwise(0) for s in SCRIPTS[1:]),
               F.when(F.col(SCRIPTS[0]) > 0, 1).otherwise(0))
    return x.select("headstone_id", pick.alias("script"), n.cast("long").alias("n_letters"),
                    (used >= 2).alias("mixed"))


def inscription_scripts(spark: SparkSession, root: str) -> DataFrame:
    return dominant_script(Tables(spark, root).headstones)
