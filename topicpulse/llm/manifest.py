"""Merkle trees over the rows of a dataset, with a proof for every row.

The rows of a group, in order, are the leaves of a tree; every :data:`FANOUT`
consecutive nodes are hashed together until one is left. The groups' roots are
then the leaves of one more tree. A row's proof holds its siblings on each
level, so that anyone who holds the root can check the row alone.

Leaves lie in aligned chunks, each hashed in one task. Chunks then exchange
roots like a butterfly: in every round, each chunk gets the roots of the
neighbouring subtrees and hashes their common parent itself. Hashing it in every
chunk is cheap, and when the top is reached, each chunk already holds the upper
part of its proofs; nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.columns import set_aside, with_fields
from topicpulse.session import materialize

#: Nodes that are hashed into one.
FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS

#: Levels of the tree inside a chunk of 8 ** 4 = 4,096 leaves.
CHUNK_LEVELS = 4

DIGEST_CHARS = 64

PROOF = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column) -> Column:
    """Hex SHA-256 of a record: each value as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _hash_levels(nodes: list[str], levels: int) -> tuple[list[list[str]], str]:
    """The runs of each level, as joined text, and the node they end in."""
    runs = []
    for _ in range(levels):
        runs.append(["".join(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [hashlib.sha256(run.encode()).hexdigest() for run in runs[-1]]
    return runs, nodes[0]


def _numbered(rows: DataFrame, order: str, digest: str) -> DataFrame:
    """Add ``index``, the position in its ``tree``, and ``leaves``, the number of leaves there.

    Rows are sorted over all tasks and stored; then only the counts of each
    task and tree are added up.
    """
    by = ["tree", order, digest]
    rows = materialize(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("task", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "task", "first", F.sum("n").over(tree.orderBy("task")).alias("upto"), "n", F.sum("n").over(tree).alias("leaves"))
    return rows.join(runs, ["tree", "task"]).withColumn("index", F.expr("at - first + upto - n")).drop("at", "task", "first", "upto", "n")


def _butterfly(chunks: DataFrame, most: int) -> DataFrame:
    """From each chunk's own root to its tree's: ``tree, chunk, node, proof`` for ``tree, chunk, chunks, node``.

    In the round for subtrees of ``size`` chunks, a chunk sends its node to the
    chunks at the same offset of the neighbouring subtrees. The last subtree may
    hold fewer chunks; each of them then serves several offsets.
    """
    chunks = chunks.withColumn("proof", F.array().cast(PROOF))
    size = 1
    while size < most:
        run = size * FANOUT
        own, offset, first = F.expr(f"chunk div {size}"), F.col("chunk") % size, F.expr(f"chunk div {run} * {run}")
        held = F.least(F.lit(size).cast("long"), F.col("chunks") - own * size)

        def receivers(start: Column) -> Column:
            last = F.least(start + size, F.col("chunks")) - 1
            return F.when(start + offset <= last, F.sequence(start + offset, last, held)).otherwise(F.array().cast("array<bigint>"))

        starts = F.sequence(first, F.least(first + run, F.col("chunks")) - 1, F.lit(size).cast("long"))
        rising = F.col("chunks") > size
        to = F.when(rising, F.flatten(F.transform(starts, receivers))).otherwise(F.array("chunk"))
        sent = chunks.select("tree", "chunks", own.alias("from"), "node", "chunk", "proof", F.explode(to).alias("to"))
        mine = F.when(F.col("to") == F.col("chunk"), F.struct("from", "node", "proof"))
        sent = sent.select("tree", "chunks", F.col("to").alias("chunk"), "from", "node", mine.alias("mine"))
        met = sent.groupBy("tree", "chunk", "chunks").agg(F.sort_array(F.collect_list(F.struct("from", "node"))).alias("nodes"), F.max("mine").alias("mine"))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("nodes", keep), lambda n: n["node"]), "")

        level = F.struct(joined(lambda n: n["from"] < F.col("mine.from")).alias("before"), joined(lambda n: n["from"] > F.col("mine.from")).alias("after"))
        chunks = met.select(
            "tree", "chunk", "chunks", F.when(rising, F.sha2(joined(lambda n: F.lit(True)), 256)).otherwise(F.col("mine.node")).alias("node"),
            F.when(rising, F.array_append("mine.proof", level)).otherwise(F.col("mine.proof")).alias("proof"),
        )
        size = run
    return chunks.select("tree", "chunk", "node", "proof")


def _prove(rows: DataFrame, order: str, digest: str, chunk_levels: int, grouped: bool) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to rows with a ``tree``; with ``grouped``, the trees' roots form a tree of their own."""
    rows = _numbered(rows, order, digest).withColumn("chunk", F.shiftright("index", FANOUT_BITS * chunk_levels))

    def levels_of(leaves: int) -> int:
        levels = 0
        while levels < chunk_levels and FANOUT**levels < leaves:
            levels += 1
        return levels

    def root_of(group: pa.Table) -> pa.Table:
        group = group.sort_by("index")
        leaves = group["leaves"][0].as_py()
        node = _hash_levels(group[digest].to_pylist(), levels_of(leaves))[1]
        chunks = -(-leaves // FANOUT**chunk_levels)
        return pa.table({"tree": group["tree"][:1], "chunk": group["chunk"][:1], "chunks": pa.array([chunks]), "node": pa.array([node])})

    leaves = rows.select("tree", "chunk", "index", "leaves", digest)
    chunks = materialize(leaves.groupBy("tree", "chunk").applyInArrow(root_of, "tree string, chunk long, chunks long, node string"), "chunk-roots")
    most = chunks.agg(F.max("chunks")).first()[0] or 1
    upper = materialize(_butterfly(chunks, most), "chunk-proofs").withColumnRenamed("node", "subroot")
    if grouped:
        trees = upper.where("chunk = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("leaf"))
        top = _prove(trees, "name", "leaf", chunk_levels, grouped=False).select(F.col("name").alias("tree"), "root", F.col("proof").alias("top"))
        upper = upper.join(top, "tree").select("tree", "chunk", "subroot", "root", F.concat("proof", "top").alias("upper"))
    else:
        upper = upper.select("tree", "chunk", "subroot", F.col("subroot").alias("root"), F.col("proof").alias("upper"))

    fields = with_fields(rows.drop("leaves", "chunk"), f"subroot string, root string, proof {PROOF}")

    def complete(group: pa.Table, above: pa.Table) -> pa.Table:
        group = group.sort_by("index")
        runs = _hash_levels(group[digest].to_pylist(), levels_of(group["leaves"][0].as_py()))[0]
        upper = above["upper"][0].as_py()
        proofs = []
        for i in range(len(group)):
            proof = []
            for level in runs:
                at, i = DIGEST_CHARS * (i % FANOUT), i // FANOUT
                proof.append({"before": level[i][:at], "after": level[i][at + DIGEST_CHARS :]})
            proofs.append(proof + upper)
        new = {n: pa.array([above[n][0].as_py()] * len(group), pa.string()) for n in ("subroot", "root")}
        new["proof"] = pa.array(proofs, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        return pa.table({n: new[n] if n in new else group[n] for n in fields.names})

    return rows.groupBy("tree", "chunk").cogroup(upper.groupBy("tree", "chunk")).applyInArrow(complete, fields)


def prove(rows: DataFrame, group: str, order: str, digest: str, chunk_levels: int = CHUNK_LEVELS) -> DataFrame:
    """Add ``index``, ``subroot``, ``root`` and ``proof`` to rows with a hex SHA-256 in column ``digest``.

    The leaves of each value of ``group`` ascend by ``order``, null first and
    rows with equal order by their digest; the groups ascend by their UTF-8
    bytes, null first. Null is a group of its own. A single leaf is the root of
    its tree. ``proof`` lists, from the leaf to the root, the joined hex digests
    of the siblings ``before`` and ``after`` the node; :func:`fold` follows it.
    A column of the rows with one of the new names gives way; a table without
    rows gives none.
    """
    mark = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    aside, back = set_aside(rows, {"index", "subroot", "root", "proof"})
    leaves = rows.select(*aside, mark.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("leaf"))
    return _prove(leaves, "order", "leaf", chunk_levels, grouped=True).select(*back, "index", "subroot", "root", "proof")
