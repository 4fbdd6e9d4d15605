"""Graph walks expressed as iterated joins over edge tables.

Each round is one join of the current frontier with the edge list; rounds are
checkpointed so lineage stays short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravewise.session import checkpoint_dir, materialize


def reachable_within(edges: DataFrame, max_hops: int, sources: DataFrame | None = None
                     ) -> DataFrame:
    """(src, dst, hops): shortest directed path length 1..max_hops.

    ``edges`` has columns (src, dst).  ``sources`` (column src) restricts the
    start nodes.  Breadth-first: each round extends the previous frontier by
    one edge and keeps only pairs not reached in fewer hops.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select("src", "dst").distinct()
    frontier = e if sources is None else e.join(sources.select("src").distinct(), "src", "left_semi")
    frontier = frontier.withColumn("hops", F.lit(1)).transform(materialize)
    reached = frontier
    for hop in range(2, max_hops + 1):
        step = (frontier.select("src", F.col("dst").alias("mid"))
                .join(e.select(F.col("src").alias("mid"), "dst"), "mid")
                .select("src", "dst").distinct()
                .join(reached.select("src", "dst"), ["src", "dst"], "left_anti")
                .withColumn("hops", F.lit(hop))
                .transform(materialize))
        if step.isEmpty():
            break
        reached = reached.unionByName(step).transform(materialize)
        frontier = step
    return reached


def _edge_state(edges: DataFrame) -> tuple:
    """Count and order-free digest of an edge set, to see whether it changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest of ``src`` and all its ``dst``, to every edge."""
    low = edges.groupBy("src").agg(F.min("dst").alias("m"))
    return edges.join(low, "src").withColumn("m", F.least("src", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id of each undirected component.

    ``edges`` has columns (src, dst).  Star contraction: every node first hands
    its larger neighbours to the smallest node it sees, then its smaller ones,
    until the edges are stars around each component's smallest node and no
    longer change.  No step gathers a component: minima combine before each
    shuffle, and a node of very high degree meets its single minimum in a join
    whose crowded partitions AQE splits.  Rows with a null end are left out; a
    node whose only edge leads to itself is its own component.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.select("src", "dst").dropna()
    stars = (given.filter("src != dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().transform(materialize))
    state = _edge_state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = (_to_smallest_neighbour(both).filter("dst > src")
                 .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())
        small = _to_smallest_neighbour(large)
        stars = (small.select(F.explode(F.array(F.struct("src", F.col("m").alias("dst")),
                                                F.struct(F.col("dst").alias("src"),
                                                         F.col("m").alias("dst")))).alias("e"))
                 .select("e.src", "e.dst").filter("src != dst").distinct().transform(materialize))
        before, state = state, _edge_state(stars)
        if state == before:
            break
    loops = given.filter("src = dst").select(F.col("src").alias("node"), F.col("src").alias("component"))
    linked = (stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
              .unionByName(stars.select(F.col("dst").alias("node"), F.col("dst").alias("component"))))
    return linked.unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))


def _follow_to_end(pointers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ended, endless) for pointers (id, cur), one per id, by pointer doubling.

    ``ended`` (id, cur, hops) says where a chain leaves the table of pointers;
    ``endless`` (id, cur) holds the nodes whose chains run into a cycle.  Every
    round doubles the hops of the open nodes.  As long as a chain with an end is
    open, one of its nodes gets there in the next round, so the first round
    without one leaves only cycles.
    """
    known = pointers.select(F.col("id").alias("cur"), F.lit(False).alias("ended"))
    state = (pointers.join(known, "cur", "left")
             .select("id", "cur", F.lit(1).cast("long").alias("hops"), F.coalesce("ended", F.lit(True)).alias("ended"))
             .transform(materialize))
    done, running = state.filter("ended"), state.filter("not ended")
    while not running.isEmpty():
        ahead = done.unionByName(running).select(
            F.col("id").alias("cur"), F.col("cur").alias("to"), F.col("hops").alias("more"), "ended")
        step = (running.drop("ended").join(ahead, "cur")
                .select("id", F.col("to").alias("cur"), (F.col("hops") + F.col("more")).alias("hops"), "ended")
                .repartition("id").transform(materialize))  # else a broadcast join would keep the union's partitions
        if step.filter("ended").isEmpty():
            break
        done, running = done.unionByName(step.filter("ended")), step.filter("not ended")
    return done.drop("ended"), running.select("id", "cur")


def _hops_to_revisit(pointers: DataFrame, jumps: DataFrame) -> DataFrame:
    """(id, hops) until a chain first meets a node again, for chains that all end in cycles.

    ``jumps`` (id, cur) are some hops ahead of the ``pointers``.  Doubling them
    brings all nodes onto their cycles, after which the set of nodes reached no
    longer shrinks.
    """
    reached = jumps.select("cur").distinct().count()
    while True:
        ahead = jumps.select(F.col("id").alias("cur"), F.col("cur").alias("to"))
        jumps = jumps.join(ahead, "cur").select("id", F.col("to").alias("cur")).transform(materialize)
        before, reached = reached, jumps.select("cur").distinct().count()
        if reached == before:
            break
    on_cycle = jumps.select(F.col("cur").alias("id")).distinct().transform(materialize)
    ring = connected_components(pointers.join(on_cycle, "id").select(F.col("id").alias("src"), F.col("cur").alias("dst")))
    length = ring.groupBy("component").agg(F.count("*").alias("length"))
    ring = ring.join(length, "component").select(F.col("node").alias("id"), "length").transform(materialize)
    ways_in, _ = _follow_to_end(pointers.join(on_cycle, "id", "left_anti"))
    return (ways_in.join(ring.withColumnRenamed("id", "cur"), "cur")
            .select("id", (F.col("hops") + F.col("length")).alias("hops"))
            .unionByName(ring.withColumnRenamed("length", "hops")))


def follow_pointers(nodes: DataFrame, id_col: str, next_col: str) -> DataFrame:
    """Resolve each node's chain of pointers.

    Returns (id, canonical_id, depth, status) with status 'live' (own pointer
    null), 'merged' (chain ends at a live node), 'dangling' (chain reaches an id
    that is not a node) or 'cycle' (chain revisits a node).  ``depth`` counts the
    hops until that is seen.  Ids must be unique.  The number of rounds grows with
    the logarithm of the longest chain.
    """
    checkpoint_dir(nodes.sparkSession)
    given = nodes.select(F.col(id_col).alias("id"), F.col(next_col).alias("cur")).transform(materialize)
    live, pointers = given.filter("cur is null").select("id"), given.filter("cur is not null")
    ended, endless = _follow_to_end(pointers)
    ends = live.select(F.col("id").alias("cur"), F.col("id").alias("canonical_id"))
    out = (live.select("id", F.col("id").alias("canonical_id"), F.lit(0).alias("depth"), F.lit("live").alias("status"))
           .unionByName(ended.join(ends, "cur", "left").select(
               "id", "canonical_id", F.col("hops").alias("depth"),
               F.when(F.col("canonical_id").isNull(), "dangling").otherwise("merged").alias("status"))))
    if not endless.isEmpty():
        cyclic = _hops_to_revisit(pointers.join(endless.select("id"), "id", "left_semi"), endless)
        out = out.unionByName(cyclic.select("id", F.lit(None).cast(given.schema["id"].dataType).alias("canonical_id"),
                                            F.col("hops").alias("depth"), F.lit("cycle").alias("status")))
    return out.select("id", "canonical_id", F.col("depth").cast("int"), "status")
