"""Shortest ways on networks, block by block.

A network is cut into blocks of nearby nodes.  Each round searches the blocks
that were reached anew, every block in a task of its own, and hands what it finds
beyond its border to the blocks there.  A network in one block takes one round,
however many links a way has, and no task ever holds more than a block.
"""

from __future__ import annotations

from functools import reduce
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravewise.session import materialize, ship_package


def search_block(links: pd.DataFrame, known: pd.DataFrame) -> dict[tuple[int, int], float]:
    """{(block, node): length} of the nodes that are nearer than ``known`` says, or new.

    ``links`` leave the nodes of one block; nodes of other blocks are reached, not searched.
    """
    ways: dict[int, list[tuple[int, float, int]]] = {}
    for source, block, target, length in zip(links["node"], links["next_block"], links["next_node"], links["length"]):
        ways.setdefault(source, []).append((target, length, block))
    best = dict(zip(known["node"], known["length"]))
    heap = [(length, node) for node, length in best.items()]
    heapify(heap)
    found: dict[tuple[int, int], float] = {}
    while heap:
        length, node = heappop(heap)
        if length > best[node]:
            continue
        for target, step, block in ways.get(node, ()):
            if length + step < best.get(target, float("inf")):
                best[target] = found[block, target] = length + step
                heappush(heap, (length + step, target))
    return found


def shortest_lengths(links: DataFrame, starts: DataFrame, network: list[str]) -> DataFrame:
    """(network, node, length): the length of the shortest way from a start to every node in reach.

    ``links`` has the columns of ``network`` (which tell networks apart), block, node,
    next_block, next_node and length, one row for each direction; ``starts`` has
    network, block and node.  Nodes are whole numbers, blocks too, and lengths aren't
    negative.  Where a network has several starts, the nearest counts.
    """
    ship_package(links.sparkSession)
    place = [*network, "block"]
    links = links.select(*place, "node", "next_block", "next_node", "length").transform(materialize)
    reached = starts.select(*place, "node", F.lit(0.0).alias("length"), F.lit(True).alias("arrived")).distinct().transform(materialize)
    rounds = [reached]  # what each round found; of the lengths of a node, the smallest holds
    keys = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in links.select(*network).schema)

    def search(key: tuple, out: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = search_block(out, known)
        rows = [(*key[:-1], block, node, length, block != key[-1]) for (block, node), length in found.items()]
        return pd.DataFrame(rows, columns=[*place, "node", "length", "arrived"])

    def every_round() -> DataFrame:
        return reduce(DataFrame.union, rounds).drop("arrived")

    def shortest(blocks: DataFrame) -> DataFrame:
        """The lengths so far in some blocks; the others stay where they are."""
        here = every_round().join(F.broadcast(blocks.select(*place).distinct()), place, "left_semi")
        return here.groupBy(*place, "node").agg(F.min("length").alias("length"))

    while not reached.isEmpty():
        known = shortest(reached).toDF(*place, "node", "length")  # columns of its own, as the sides are related
        active = F.broadcast(reached.select(*place).distinct())
        found = (links.join(active, place, "left_semi").groupBy(*place).cogroup(known.groupBy(*place))
                 .applyInPandas(search, f"{keys}, block long, node long, length double, arrived boolean"))
        # Several blocks may reach the same node; what counts is the nearest, if it beats what was known.
        nearest = (found.groupBy(*place, "node").agg(F.min_by(F.struct("length", "arrived"), "length").alias("new"))
                   .transform(materialize))
        before = shortest(nearest).withColumnRenamed("length", "before")
        better = (nearest.join(before, [*place, "node"], "left")
                  .filter(F.col("before").isNull() | (F.col("new.length") < F.col("before")))
                  .select(*place, "node", "new.length", "new.arrived").transform(materialize))
        rounds.append(better)
        reached = better.filter("arrived")
    return every_round().groupBy(*network, "node").agg(F.min("length").alias("length"))
