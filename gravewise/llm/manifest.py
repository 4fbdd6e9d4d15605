"""A manifest that proves which rows a data set held: Merkle trees with a proof per row.

The rows of a group are leaves, in order.  Every two neighbours become the digest
of their digests, level by level, until one is left; the groups' tops become one
root in the same way.  A row's proof lists its siblings on the way up, so anyone
with the root can test the row without the other rows.

The binary digits of a leaf's rank say where it stands.  Within a block of leaves
the digits are grouped away one after the other, each time nesting two nodes in
their parent.  A whole block is then one row, and unfolding it gives the proofs of
its leaves.  Only the tops of the blocks go on to the levels above, in blocks again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.llm.batches import read_table, small_side
from gravewise.operators.ranking import global_row_number
from gravewise.session import materialize

#: Levels of a block, which holds two to this power leaves.
LEVELS = 8

_STEPS = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | F.Column) -> F.Column:
    """SHA-256 of the values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    def field(column):
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def fold(leaf: str | F.Column, proof: str | F.Column) -> F.Column:
    """The root that a leaf's digest and the siblings in a proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def siblings(proof: str | F.Column) -> F.Column:
    """The digests of a proof in one text, from the leaf upwards."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def _height(leaves: F.Column) -> F.Column:
    """The number of levels above so many leaves."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _nest(nodes: DataFrame) -> DataFrame:
    """(tree, height, block, digest, kids): one row per block, from (tree, height, rank, digest, row)."""
    digits = [f"digit{level}" for level in range(LEVELS)]
    nodes = (nodes.withColumns({"block": F.shiftright("rank", LEVELS)} |
                               {d: F.shiftright("rank", level).bitwiseAND(1) for level, d in enumerate(digits)})
             .withColumn("kids", F.col("row")).repartition("tree", "block"))
    for level, digit in enumerate(digits):
        pair = F.sort_array(F.collect_list(F.struct(digit, "digest", "kids")))
        joined = F.sha2(F.array_join("kids.digest", ""), 256)
        # The tree ends below the top of its only block if it has few leaves.
        nodes = (nodes.groupBy("tree", "height", "block", *digits[level + 1:]).agg(pair.alias("kids"))
                 .withColumn("digest", F.when(F.col("height") > level, joined).otherwise(F.col("kids")[0]["digest"])))
    return nodes


def _unfold(blocks: DataFrame) -> DataFrame:
    """One row per leaf of the blocks: its ``row``, the proof from it upwards, and the tops above."""
    for level in reversed(range(LEVELS)):
        digit = f"digit{level}"

        def placed(kid):
            beside = lambda test: F.array_join(F.transform(F.filter("kids", test), lambda k: k.digest), "")
            step = F.struct(beside(lambda k: k[digit] < kid[digit]).alias("before"),
                            beside(lambda k: k[digit] > kid[digit]).alias("after"))
            return F.struct(kid.kids.alias("kids"), step.alias("step"))

        proof = F.when(F.col("height") > level, F.concat(F.array("kid.step"), "proof")).otherwise(F.col("proof"))
        blocks = (blocks.withColumn("kid", F.explode(F.transform("kids", placed)))
                  .select("tree", "height", F.col("kid.kids").alias("kids"), proof.alias("proof"), "subroot", "root"))
    return blocks.withColumnRenamed("kids", "row")


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Proofs of (tree, height, rank, digest, row); ``finish`` says what is above the tree tops.

    It turns (tree, digest) into (tree, proof, subroot, root).
    """
    blocks = _nest(nodes).transform(materialize)
    if blocks.filter(F.col("height") > LEVELS).isEmpty():
        return _unfold(blocks.join(finish(blocks.select("tree", "digest")), "tree"))
    tops = blocks.select("tree", (F.col("height") - LEVELS).alias("height"), F.col("block").alias("rank"), "digest",
                         F.struct("block").alias("row"))
    above = _prove(tops, finish).select("tree", "row.block", "proof", "subroot", "root")
    return _unfold(blocks.join(above, ["tree", "block"]))


def add_proofs(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``rows`` with the columns proof, subroot and root.

    ``digest`` holds each row's own digest.  The leaves of a group follow ``order``,
    null first, and rows that tie there follow their digests; the groups follow
    their values, null first.  A node without a neighbour is hashed alone.  A proof
    has a step per level, with the digests ``before`` and ``after`` the node on the
    way up; both are empty for a node without a neighbour.

    Existing columns of those three names are replaced.  Rows are carried along, so
    keep them narrow; their columns must be of types that can be sorted.
    """
    names = [c for c in rows.columns if c not in ("proof", "subroot", "root")]
    leaves = rows.select(F.struct(*names).alias("row"), F.col(digest).alias("digest"),
                         F.col(group).alias("group"), F.col(order).alias("order"))
    leaves = global_row_number(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.asc("digest")], "place")
    sizes = leaves.groupBy("group").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("leaves"))
    trees = small_side(global_row_number(sizes, [F.col("start")], "tree").withColumnRenamed("group", "name"))
    nodes = (leaves.join(trees, F.col("group").eqNullSafe(F.col("name")))
             .select("tree", _height(F.col("leaves")).alias("height"), (F.col("place") - F.col("start")).alias("rank"),
                     "digest", "row"))
    none = F.array().cast(_STEPS)

    def join_groups(tops: DataFrame) -> DataFrame:
        single = tops.select(F.lit(0).alias("tree"), _height(F.lit(trees.count())).alias("height"),
                             (F.col("tree") - 1).alias("rank"), "digest", F.struct("tree", "digest").alias("row"))
        root = lambda top: top.select("tree", none.alias("proof"), F.col("digest").alias("subroot"),
                                      F.col("digest").alias("root"))
        return _prove(single, root).select("row.tree", "proof", F.col("row.digest").alias("subroot"), "root")

    return _prove(nodes, join_groups).select("row.*", "proof", "subroot", "root")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's digests and proof, and whether the proof still holds after some rows were changed.

    The change is made to test the manifest: the documents whose doc_id has a
    CRC-32 that 7 divides get one more in n_chars.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    size = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    digest = lambda n_chars: row_digest("doc_id", "source", "lang", n_chars, "text")
    leaves = read_table(spark, root, "documents").select("doc_id", "lang", digest("n_chars").alias("leaf"),
                                                         digest(size).alias("found"))
    folded = fold("found", "proof")
    return (add_proofs(leaves, "leaf", group="lang", order="doc_id")
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings("proof"), 256).alias("proof_sha256"),
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
