"""Database replica monitoring from LSN polls: lag per poll round, as-of pairing
of replica positions, alert onsets and last known state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.operators.sequence import day_bucket, running
from gravewise.sources.tables import Tables

LAG_ALERT_MS = 847.0
LSN_TO_MS = 0.001
POLL_SECONDS = 15
PRIMARY = "primary"


def alert_text(host, lag) -> "F.Column":
    """Alert message with the lag in whole milliseconds: '[ALERT] <host>: <n>ms lag'."""
    return F.format_string("[ALERT] %s: %dms lag", host, F.floor(lag).cast("long"))


def clean_polls(polls: DataFrame) -> DataFrame:
    """Polls with a known LSN and a normalised host name."""
    return (polls.filter(F.col("lsn").isNotNull())
            .select("poll_id", "cluster_id", F.lower(F.trim("host")).alias("host"),
                    "polled_at", "lsn"))


def lag_ms(primary_lsn, replica_lsn):
    return F.greatest(primary_lsn - replica_lsn, F.lit(0)) * F.lit(LSN_TO_MS)


def last_state(polls: DataFrame) -> DataFrame:
    p = clean_polls(polls)
    return (p.groupBy("cluster_id", "host")
            .agg(F.max("polled_at").alias("last_polled_at"),
                 F.max_by("lsn", F.struct("polled_at", "lsn")).alias("last_lsn"),
                 F.count("*").alias("polls")))


def replica_last_state(spark: SparkSession, root: str) -> DataFrame:
    return last_state(Tables(spark, root).lsn_polls)


REPLICA_LAST_STATE_SQL = """
select cluster_id, lower(trim(host)) as host, max(polled_at) as last_polled_at,
  arg_max(lsn, (polled_at, lsn)) as last_lsn, count(*) as polls
from lsn_polls where lsn is not null group by all
"""


def with_primary_position(p: DataFrame) -> DataFrame:
    """Replica polls with the LSN of the cluster's latest primary poll at or before
    them (equal times: the larger LSN); polls without one are dropped."""
    kind = F.when(F.col("host") == PRIMARY, 0).otherwise(1)
    x = running(p.withColumn("_kind", kind), ["cluster_id"],
                [F.col("polled_at"), F.col("_kind"), F.col("lsn"), F.col("poll_id")],
                F.when(F.col("_kind") == 0, F.col("lsn")), day_bucket("polled_at"),
                "last", "primary_lsn")
    return x.filter((F.col("_kind") == 1) & F.col("primary_lsn").isNotNull()).drop("_kind")


def alert_onsets(polls: DataFrame, threshold: float = LAG_ALERT_MS) -> DataFrame:
    r = with_primary_position(clean_polls(polls))
    r = r.withColumn("lag_ms", lag_ms(F.col("primary_lsn"), F.col("lsn"))) \
        .withColumn("alerting", F.col("lag_ms") > threshold)
    r = running(r, ["cluster_id", "host"], [F.col("polled_at"), F.col("poll_id")],
                F.col("alerting"), day_bucket("polled_at"), "last", "prev_alerting",
                inclusive=False)
    onset = F.col("alerting") & (F.col("prev_alerting").isNull() | ~F.col("prev_alerting"))
    return r.filter(onset).select("cluster_id", "host", "polled_at", "poll_id", "lag_ms")


def lag_alert_onsets(spark: SparkSession, root: str, threshold: float = LAG_ALERT_MS) -> DataFrame:
    return alert_onsets(Tables(spark, root).lsn_polls, threshold)


LAG_ALERT_ONSETS_SQL = """
with p as (select poll_id, cluster_id, lower(trim(host)) as host, polled_at, lsn from lsn_polls where lsn is not null),
r as (select r.*, (select arg_max(x.lsn, (x.polled_at, x.lsn)) from p x where x.host = 'primary'
                   and x.cluster_id = r.cluster_id and x.polled_at <= r.polled_at) as primary_lsn
      from p r where r.host <> 'primary'),
a as (select *, greatest(primary_lsn - lsn, 0) * 1e-3 as lag_ms from r where primary_lsn is not null),
b as (select *, lag_ms > 847 as alerting,
        lag(lag_ms > 847) over (partition by cluster_id, host order by polled_at, poll_id) as prev from a)
select cluster_id, host, polled_at, poll_id, lag_ms from b where alerting and (prev is null or not prev)
"""


def replica_positions_asof(polls: DataFrame) -> DataFrame:
    """For every primary poll and replica host of its cluster, the replica's latest
    poll at or before it (equal times: the larger LSN)."""
    p = clean_polls(polls)
    prim = p.filter(F.col("host") == PRIMARY)
    hosts = p.filter(F.col("host") != PRIMARY).select("cluster_id", "host").distinct()
    probes = (prim.select("cluster_id", F.col("poll_id").alias("primary_poll_id"), "polled_at",
                          F.col("lsn").alias("primary_lsn"))
              .join(hosts, "cluster_id")
              .select("cluster_id", "host", "polled_at", "primary_poll_id", "primary_lsn",
                      F.lit(None).cast("long").alias("lsn"), F.lit(1).alias("_kind")))
    reps = (p.filter(F.col("host") != PRIMARY)
            .select("cluster_id", "host", "polled_at",
                    F.lit(None).cast("long").alias("primary_poll_id"),
                    F.lit(None).cast("long").alias("primary_lsn"), "lsn", F.lit(0).alias("_kind")))
    x = running(probes.unionByName(reps), ["cluster_id", "host"],
                [F.col("polled_at"), F.col("_kind"), F.col("lsn")],
                F.when(F.col("_kind") == 0, F.struct(F.col("lsn").alias("l"),
                                                     F.col("polled_at").alias("t"))),
                day_bucket("polled_at"), "last", "rep")
    return (x.filter((F.col("_kind") == 1) & F.col("rep").isNotNull())
            .select("cluster_id", "primary_poll_id", "polled_at", "host", "primary_lsn",
                    F.col("rep.l").alias("replica_lsn"), F.col("rep.t").alias("replica_polled_at"),
                    lag_ms(F.col("primary_lsn"), F.col("rep.l")).alias("lag_ms")))


def replica_lsn_asof(spark: SparkSession, root: str) -> DataFrame:
    return replica_positions_asof(Tables(spark, root).lsn_polls)


REPLICA_LSN_ASOF_SQL = """
with p as (select poll_id, cluster_id, lower(trim(host)) as host, polled_at, lsn from lsn_polls where lsn is not null),
x as (select pr.cluster_id, pr.poll_id as primary_poll_id, pr.polled_at, r.host, pr.lsn as primary_lsn,
        arg_max(r.lsn, (r.polled_at, r.lsn)) as replica_lsn, max(r.polled_at) as replica_polled_at
      from p pr join p r on r.cluster_id = pr.cluster_id and r.host <> 'primary' and r.polled_at <= pr.polled_at
      where pr.host = 'primary' group by all)
select *, greatest(primary_lsn - replica_lsn, 0) * 1e-3 as lag_ms from x
"""


def lag_by_round(polls: DataFrame, seconds: int = POLL_SECONDS,
                 threshold: float = LAG_ALERT_MS) -> DataFrame:
    """Lag of every replica against the primary within each poll round."""
    p = clean_polls(polls).withColumn("w", F.window("polled_at", f"{seconds} seconds"))
    last = (p.groupBy("cluster_id", F.col("w.start").alias("window_start"), "host")
            .agg(F.max_by("lsn", F.struct("polled_at", "lsn")).alias("lsn")))
    prim = last.filter(F.col("host") == PRIMARY).select("cluster_id", "window_start",
                                                         F.col("lsn").alias("primary_lsn"))
    rep = last.filter(F.col("host") != PRIMARY).withColumnRenamed("lsn", "replica_lsn")
    j = rep.join(prim, ["cluster_id", "window_start"])
    lag = lag_ms(F.col("primary_lsn"), F.col("replica_lsn"))
    return j.select("cluster_id", "window_start", "host", "primary_lsn", "replica_lsn",
                    lag.alias("lag_ms"), (lag > threshold).alias("alert"))


def replica_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    return lag_by_round(Tables(spark, root).lsn_polls)


REPLICA_LAG_MONITOR_SQL = """
with p as (select cluster_id, lower(trim(host)) as host, polled_at, lsn,
             to_timestamp(floor(epoch(polled_at) / 15) * 15) as window_start
           from lsn_polls where lsn is not null),
l as (select cluster_id, window_start, host, arg_max(lsn, (polled_at, lsn)) as lsn from p group by all)
select r.cluster_id, r.window_start, r.host, pr.lsn as primary_lsn, r.lsn as replica_lsn,
  greatest(pr.lsn - r.lsn, 0) * 1e-3 as lag_ms, greatest(pr.lsn - r.lsn, 0) * 1e-3 > 847 as alert
from l r join l pr on pr.cluster_id = r.cluster_id and pr.window_start = r.window_start and pr.host = 'primary'
where r.host <> 'primary'
"""
