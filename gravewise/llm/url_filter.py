"""URL filters: written rules, and association rules mined from what they decided.

The longest written rule that fits a URL decides it.  The URLs decided so are
labels: FP-growth finds combinations of tokens that blocked URLs share, and those
that are rare enough in allowed URLs judge the URLs that no rule covers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.llm.batches import read_table, small_side
from gravewise.session import materialize

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

#: Token combinations count from this number of blocked URLs, and from this share of blocked ones among all with them.
MIN_SUPPORT, MIN_CONFIDENCE = 5, 0.8

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or for null."""
    part = lambda k: F.coalesce(F.regexp_extract(url, _URL, k), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def fitting_rule(rules: tuple[UrlRule, ...], host: str = "host", path: str = "path") -> F.Column:
    """The longest rule that fits, as struct<length, rule, verdict>, or null.

    ``rules`` is a written list; each row is compared with all of it.
    """
    options = [F.when((F.col(host).eqNullSafe(r.host) | F.endswith(host, F.lit(f".{r.host}")))
                      & F.startswith(path, F.lit(r.path)),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*options))


def url_tokens(host: str = "host", path: str = "path") -> F.Column:
    """The distinct words of host and path; those of the host end with a dot."""
    words = lambda c: F.filter(F.split(c, r"[^\p{L}\p{N}]+"), lambda t: t != "")
    return F.array_distinct(F.concat(F.transform(words(host), lambda t: F.concat(t, F.lit("."))),
                                     words(F.lower(path))))


def containing(urls: DataFrame, found: DataFrame) -> DataFrame:
    """Each row of ``urls`` (with _tokens) with each row of ``found`` (with tokens, rarest) that is in it."""
    return (urls.withColumn("rarest", F.explode("_tokens")).join(found, "rarest")
            .filter(F.size(F.array_except("tokens", "_tokens")) == 0))


def _for_all_alike(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each rule once for every choice among the tokens that are ``alike`` its own."""
    ways = (rules.select("*", F.posexplode("tokens").alias("at", "token")).join(tokens, "token")
            .groupBy(*rules.columns).agg(F.sort_array(F.collect_list(F.struct("at", "alike"))).alias("ways")))
    extend = lambda chosen, way: F.flatten(F.transform(chosen, lambda c: F.transform(way.alike, lambda t: F.array_append(c, t))))
    chosen = F.aggregate("ways", F.array(F.array().cast("array<string>")), extend)
    at = F.array_position("tokens", F.col("rarest")).cast("int")
    return (ways.select(F.explode(chosen).alias("chosen"), at.alias("at"), "confidence", "support")
            .select(F.array_sort("chosen").alias("tokens"), F.element_at("chosen", F.col("at")).alias("rarest"),
                    "confidence", "support"))


def mine_rules(labelled: DataFrame, min_support: int = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, rarest, confidence, support): token combinations that go with blocked URLs.

    ``labelled`` has tokens and verdict.  ``support`` is the number of blocked URLs
    with the combination, so allowed URLs only count for the confidence.  A
    combination is dropped if a part of it is sure enough, as that part finds the
    same URLs.  ``rarest`` is its least frequent token, by which it is looked up.

    Tokens that occur in exactly the same labelled URLs are combined as one, however
    many they are, and each of them gets the rules found.
    """
    blocked = F.col("verdict") == BLOCK
    sure = F.col("confidence") >= min_confidence
    # Sums of hashes tell in which URLs a token occurs.
    urls = F.struct(*(F.xxhash64(F.lit(k), "tokens").cast("decimal(20,0)").alias(f"h{k}") for k in range(2)))
    words = small_side(labelled.select(F.explode("tokens").alias("token"), blocked.cast("int").alias("blocked"), urls.alias("u"))
                       .groupBy("token").agg(F.sum("blocked").alias("support"), F.count(F.lit(1)).alias("freq"),
                                             F.sum("u.h0").alias("h0"), F.sum("u.h1").alias("h1"))
                       .filter(F.col("support") >= min_support)
                       .withColumn("confidence", F.col("support") / F.col("freq")))
    single = words.filter(sure).select(F.array("token").alias("tokens"), F.col("token").alias("rarest"),
                                       "confidence", "support")
    # Tokens that are sure by themselves need no company; the others are combined.
    alike = (words.filter(~sure).groupBy("freq", "h0", "h1")
             .agg(F.min("token").alias("token"), F.array_sort(F.collect_list("token")).alias("alike")))
    unsure = small_side(alike.select("token", "freq", "alike"))
    baskets = materialize(labelled.filter(blocked).withColumn("url", F.monotonically_increasing_id())
                          .select("url", F.explode("tokens").alias("token")).join(unsure, "token")
                          .groupBy("url").agg(F.collect_list("token").alias("items")).select("items"))
    # FP-growth takes a share of the baskets and rounds the number up.
    share = min(1.0, (min_support - 0.5) / max(1, baskets.count()))
    shared = (FPGrowth(minSupport=share).fit(baskets).freqItemsets
              .filter((F.size("items") > 1) & (F.col("freq") >= min_support))
              .select(F.array_sort("items").alias("tokens"), F.col("freq").alias("support")))
    shared = small_side(shared.withColumn("token", F.explode("tokens")).join(unsure, "token")
                        .groupBy("tokens", "support")
                        .agg(F.min_by("token", F.struct("freq", "token")).alias("rarest")))
    allowed = (containing(labelled.filter(~blocked).select(F.col("tokens").alias("_tokens")), shared)
               .groupBy("tokens").agg(F.count(F.lit(1)).alias("allowed")))
    several = small_side(shared.join(allowed, "tokens", "left")
                         .withColumn("confidence", F.col("support") / (F.col("support") + F.coalesce("allowed", F.lit(0))))
                         .filter(sure).select("tokens", "rarest", "confidence", "support"))
    larger = (containing(several.select(F.col("tokens").alias("_tokens")), several)
              .filter(F.size("tokens") < F.size("_tokens")).select(F.col("_tokens").alias("tokens")).distinct())
    return small_side(single.unionByName(_for_all_alike(several.join(larger, "tokens", "left_anti"), unsure)))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], url: str = "url") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rule`` is null where no written rule fits; such a URL is blocked if a mined
    combination of tokens is in it, and allowed otherwise.  Null and malformed
    URLs have no tokens and are allowed.  Repeated rows are judged alike.
    """
    host, path = split_url(url)
    parts = pages.withColumns({"host": host, "path": path}).withColumn("_fit", fitting_rule(rules))
    parts = parts.withColumn("_tokens", url_tokens())
    mined = mine_rules(parts.filter("_fit IS NOT NULL").select(F.col("_tokens").alias("tokens"), "_fit.verdict"))
    # Each combination of tokens is judged once, however many pages share it.
    caught = (containing(parts.filter("_fit IS NULL").select("_tokens").distinct(), mined)
              .select("_tokens").distinct().withColumn("_caught", F.lit(True)))
    verdict = F.coalesce("_fit.verdict", F.when(F.col("_caught"), BLOCK).otherwise(ALLOW))
    return (parts.join(caught, "_tokens", "left")
            .withColumns({"rule": F.col("_fit.rule"), "verdict": verdict})
            .drop("_fit", "_tokens", "_caught"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which written rule."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
