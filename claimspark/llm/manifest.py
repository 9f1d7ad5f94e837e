"""Merkle manifest of a dataset: one root that vouches for every row, and a proof for each row.

Rows are leaves, in order of their key, of one tree per group; the roots of
these trees are the leaves of a last one. Every eight consecutive nodes have a
parent, whose digest covers theirs.

The trees are worked through in order of their nodes' labels (level, then
place). A node's digest is sent forward to its parent through a queue ordered
by label, so a parent finds its children's digests waiting when its turn comes.
Afterwards the labels are swept backwards, and each node hands its children the
siblings on the way from itself to the root. Blocks of 4,096 consecutive nodes
are swept in a task each, through a queue in memory; between blocks Spark's
shuffle carries what is sent. No task ever sees a whole tree, however uneven
the groups are.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimspark.llm.blocks import materialize

CHILDREN = 8
BLOCK_LEVELS = 4
BLOCK = CHILDREN**BLOCK_LEVELS
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The siblings at each level, from the leaf upwards: digests before and after the node, as one text each.
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
_ARROW_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike; null is a dash."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _digest(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _levels(count: int) -> int:
    """Levels between ``count`` nodes and their root."""
    levels = 0
    while count > 1:
        count, levels = -(-count // CHILDREN), levels + 1
    return levels


def send_forward(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of every level above a block of nodes, which come first."""
    found = [digests, *([] for _ in range(levels))]
    # Messages to parents: level, parent's place, child's place, digest. In order, they are a heap already.
    queue = [(1, i // CHILDREN, i, digest) for i, digest in enumerate(digests)] if levels else []
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        digest = _digest(children)
        found[level].append(digest)
        if level < levels:
            heapq.heappush(queue, (level + 1, place // CHILDREN, place, digest))
    return found


def send_back(found: list[list[str]], above: list[dict]) -> list[list[dict]]:
    """The proof of each node of a block, from the levels that ``send_forward`` found and the proof of the block's root."""
    proofs = [above]
    for digests in reversed(found[:-1]):
        own = []
        for i in range(len(digests)):
            low = i - i % CHILDREN
            siblings = {"before": "".join(digests[low:i]), "after": "".join(digests[i + 1 : low + CHILDREN])}
            own.append([siblings, *proofs[i // CHILDREN]])
        proofs = own
    return proofs


def _placed(nodes: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add each node's ``place`` in its ``tree``, by ``order``, and the tree's ``count`` of nodes."""
    keys = ["tree", *order]
    rows = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    # Written, as ranges are drawn from a sample and may fall differently another time.
    rows = materialize(rows, name).withColumn("_part", F.shiftright("_at", 33))
    parts = rows.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "_part", "_first", F.sum("_n").over(tree).alias("count"),
        (F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_before"),
    )
    joined = rows.join(parts, ["tree", "_part"])
    return joined.withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_part", "_first", "_before")


def _block_root(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    levels = min(BLOCK_LEVELS, _levels(table["count"][0].as_py()))
    root = send_forward(table["digest"].to_pylist(), levels)[-1][0]
    count = -(-table["count"][0].as_py() // CHILDREN**levels)
    return pa.table({"tree": table["tree"][:1], "place": [table["place"][0].as_py() // BLOCK], "count": [count], "digest": [root]})


def _climb(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those roots' blocks and so on, up to one node a tree."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("count")).first()[0] or 1) > 1:
        blocks = rounds[-1].select("tree", "place", "count", "digest").groupBy("tree", F.expr(f"place div {BLOCK}"))
        rounds.append(materialize(blocks.applyInArrow(_block_root, "tree string, place long, count long, digest string"), name))
    return rounds


def _block_proofs(columns: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = min(BLOCK_LEVELS, _levels(nodes["count"][0].as_py()))
        proofs = send_back(send_forward(nodes["digest"].to_pylist(), levels), above["proof"][0].as_py())
        top = pa.array([above["top"][0].as_py()] * len(nodes), pa.string())
        return nodes.select(columns).append_column("proof", pa.array(proofs, _ARROW_PROOF)).append_column("top", top)

    return run


def _descend(rounds: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The nodes with their ``proof`` and their tree's root (``top``), given both for the root of each ``tree``."""
    for nodes in reversed(rounds[:-1]):
        schema = T.StructType([*nodes.schema, T.StructField("proof", PROOF), T.StructField("top", T.StringType())])
        proofs = (
            nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))
            .cogroup(proofs.select("tree", "place", "proof", "top").groupBy("tree", "place"))
            .applyInArrow(_block_proofs(nodes.columns), schema)
        )
    return proofs


def with_proofs(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with a ``leaf`` digest.

    Leaves stand in the tree of their ``group`` in order of ``order``; those
    equal in it, in order of their digest. The trees' roots stand in the last
    tree in byte order of their group's name, null first. A lone node is its
    tree's root. An empty table gives an empty one. All columns of ``leaves``
    are kept; they can't be named ``tree``, ``place``, ``count`` or ``digest``.
    """
    kept = leaves.columns
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    rounds = _climb(_placed(named.withColumn("digest", F.col("leaf")), [*order, "digest"], "manifest-leaves"), "manifest-blocks")
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _climb(_placed(subroots, ["group"], "manifest-subroots"), "manifest-upper")
    top = upper[-1].select("digest").first()
    root = F.lit(top[0] if top else None).cast("string")
    found = _descend(upper, upper[-1].select("*", F.lit([]).cast(PROOF).alias("proof"), F.lit("").alias("top")))
    tops = found.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("top"))
    if len(rounds) == 1:
        proven = rounds[0].join(tops.drop("place"), "tree")
    else:
        proven = _descend(rounds, tops)
    return proven.select(*kept, F.col("top").alias("subroot"), root.alias("root"), "proof")


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof. It is the true one only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def document_proofs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every document, in a tree per ``lang``."""
    leaves = docs.select("doc_id", "lang", leaf_digest(*(F.col(c) for c in DOCUMENT_FIELDS)).alias("leaf"))
    return with_proofs(leaves, "lang", ["doc_id"]).drop("lang")
