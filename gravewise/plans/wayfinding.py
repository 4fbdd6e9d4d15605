"""Ways on foot from a cemetery's centre to its graves, along the recorded walkways."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.functions.geo import ROUTING_RADIUS_M, haversine
from gravewise.operators.network import shortest_lengths
from gravewise.operators.spatial import within_distance
from gravewise.session import materialize
from gravewise.sources.tables import Tables

#: Nodes that a block of a cemetery's network holds on average.
BLOCK_NODES = 20_000


def walkway_nodes(paths: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """(cemetery_id, n_lat, n_lng, node, block): the vertices of each cemetery's walkways, numbered.

    Walkways that share a vertex meet there.  A cemetery's area is cut into as many
    rectangular blocks as its number of nodes calls for.
    """
    points = (paths.select("cemetery_id", F.explode("line").alias("v"))
              .select("cemetery_id", F.col("v.lat").alias("n_lat"), F.col("v.lng").alias("n_lng")).dropna().distinct())
    area = (points.groupBy("cemetery_id")
            .agg(F.min("n_lat").alias("south"), F.max("n_lat").alias("north"), F.min("n_lng").alias("west"),
                 F.max("n_lng").alias("east"), F.ceil(F.sqrt(F.count(F.lit(1)) / block_nodes)).alias("side")))
    part = lambda at, low, high: F.least(F.col("side") - 1, F.when(
        F.col(high) > F.col(low), F.floor((F.col(at) - F.col(low)) / (F.col(high) - F.col(low)) * F.col("side"))).otherwise(0))
    return (points.join(area, "cemetery_id")
            .select("cemetery_id", "n_lat", "n_lng", F.monotonically_increasing_id().alias("node"),
                    (part("n_lat", "south", "north") * F.col("side") + part("n_lng", "west", "east")).alias("block"))
            .transform(materialize))


def walkway_links(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """(cemetery_id, step_free, block, node, next_block, next_node, length): stretches between vertices, both ways.

    Stretches of walkways that wheelchairs can pass are in the step-free network too.
    """
    at = F.sequence(F.lit(0), F.size("line") - 2)
    stretch = F.explode(F.transform(at, lambda i: F.struct(F.col("line")[i].alias("a"), F.col("line")[i + 1].alias("b"))))
    both = F.explode(F.array(F.struct(F.col("s.a"), F.col("s.b")), F.struct(F.col("s.b").alias("a"), F.col("s.a").alias("b"))))
    end = lambda side, *names: nodes.select("cemetery_id", *(F.col(c).alias(n) for c, n in zip(
        ("n_lat", "n_lng", "block", "node"), (f"{side}_lat", f"{side}_lng", *names))))
    return (paths.filter(F.size("line") > 1)
            .select("cemetery_id", F.coalesce("accessible", F.lit(False)).alias("accessible"), stretch.alias("s"))
            .select("cemetery_id", "accessible", both.alias("s"))
            .select("cemetery_id", "accessible", F.col("s.a.lat").alias("a_lat"), F.col("s.a.lng").alias("a_lng"),
                    F.col("s.b.lat").alias("b_lat"), F.col("s.b.lng").alias("b_lng")).distinct()
            .join(end("a", "block", "node"), ["cemetery_id", "a_lat", "a_lng"])
            .join(end("b", "next_block", "next_node"), ["cemetery_id", "b_lat", "b_lng"])
            .withColumn("length", haversine("a_lat", "a_lng", "b_lat", "b_lng", ROUTING_RADIUS_M))
            .withColumn("step_free", F.explode(F.when(F.col("accessible"), F.array(F.lit(False), F.lit(True)))
                                               .otherwise(F.array(F.lit(False)))))
            .select("cemetery_id", "step_free", "block", "node", "next_block", "next_node", "length"))


def _nearness(distance: str | Column) -> Column:
    """What makes a node the nearest: the distance in millimetres, then latitude and longitude."""
    return F.struct(F.round(F.col(distance) * 1000 if isinstance(distance, str) else distance * 1000), "n_lat", "n_lng")


def nearest_nodes(points: DataFrame, nodes: DataFrame, key: str, start_radius_m: float = 1.0,
                  growth: float = 4.0) -> DataFrame:
    """(key, node, distance_m): the node nearest to each point among those of its cemetery.

    ``points`` has key, cemetery_id, lat and lng.  The search radius grows for the
    points without a node inside it, from so small a start that a point has few nodes
    in reach however dense the walkways are; a node on its very edge doesn't settle a point,
    as another one just outside may be as near in whole millimetres.
    """
    left = points.join(nodes.select("cemetery_id").distinct(), "cemetery_id", "left_semi").transform(materialize)
    radius, settled = start_radius_m, []
    while not left.isEmpty():
        last = radius > math.pi * ROUTING_RADIUS_M
        pairs = within_distance(nodes, left, radius, ("n_lat", "n_lng"), ("lat", "lng"), earth_radius=ROUTING_RADIUS_M,
                                on=("cemetery_id",))
        best = (pairs.groupBy(key).agg(F.min_by(F.struct("node", "distance_m"), _nearness("distance_m")).alias("best"))
                .filter((F.col("best.distance_m") < radius - 0.001) | F.lit(last)))
        tried = left.join(best, key, "left").transform(materialize)
        settled.append(tried.filter("best IS NOT NULL").select(key, "best.node", "best.distance_m"))
        left = tried.filter("best IS NULL").drop("best")
        if last:
            break
        radius *= growth
    if not settled:
        return left.select(key, F.lit(None).cast("long").alias("node"), F.lit(None).cast("double").alias("distance_m"))
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    return found


def ways_to_plots(plots: DataFrame, sections: DataFrame, cemeteries: DataFrame, paths: DataFrame,
                  block_nodes: int = BLOCK_NODES) -> DataFrame:
    """(plot_id, cemetery_id, off_path_m, walk_m, step_free_m) for every plot with coordinates.

    A way leads from the node nearest the cemetery's centroid to the node nearest the
    plot.  Its length is null if there is no such way, or no such node.
    """
    nodes = walkway_nodes(paths, block_nodes)
    distance = haversine("lat", "lng", "n_lat", "n_lng", ROUTING_RADIUS_M)
    centres = cemeteries.select("cemetery_id", "lat", "lng").dropna()
    starts = (nodes.join(centres, "cemetery_id").groupBy("cemetery_id")
              .agg(F.min_by(F.struct("block", "node"), _nearness(distance)).alias("start"))
              .select("cemetery_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("step_free"), "start.*"))
    lengths = shortest_lengths(walkway_links(paths, nodes), starts, ["cemetery_id", "step_free"])
    ways = lengths.groupBy("node").agg(F.min(F.when(~F.col("step_free"), F.col("length"))).alias("walk_m"),
                                       F.min(F.when(F.col("step_free"), F.col("length"))).alias("step_free_m"))
    located = (plots.select("plot_id", "section_id", "lat", "lng").dropna(subset=["lat", "lng"])
               .join(sections.select("section_id", "cemetery_id"), "section_id", "left"))
    entries = nearest_nodes(located.select("plot_id", "cemetery_id", "lat", "lng"), nodes, "plot_id")
    return (located.join(entries, "plot_id", "left").join(ways, "node", "left")
            .select("plot_id", "cemetery_id", F.col("distance_m").alias("off_path_m"), "walk_m", "step_free_m"))


def grave_wayfinding(spark: SparkSession, root: str) -> DataFrame:
    """The shortest walk to every plot, and the shortest one without steps."""
    t = Tables(spark, root)
    return ways_to_plots(t.plots, t.sections, t.cemeteries, t.paths)
