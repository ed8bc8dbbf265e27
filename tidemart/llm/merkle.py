"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs.

Nodes are labelled by level and position and processed in the order of these labels. Every
node sends its digest to its parent, which runs once all its children have reported. Spark's
sorted shuffle is the external priority queue that carries such messages from one block of
nodes to the next, spilling to disk where it must; inside a block they already leave in the
order of their labels. A second sweep runs the other way and hands every node the siblings
met on the way from there to the root, until each leaf has its whole proof.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import stored, table
from tidemart.operators.order import with_ordinal

#: Consecutive nodes that share a parent.
RUN = 16
#: Levels climbed between two shuffles; a task holds the ``RUN ** LEVELS`` nodes of a block at once.
LEVELS = 3
#: The siblings on a node's way to the root: those before and after each node passed.
PATH = "array<struct<before: binary, after: binary>>"


def row_digest(columns: Sequence[str], changed: Mapping[str, Column] | None = None) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes before it, or ``-`` if null.
    ``changed`` gives expressions to use instead of some columns."""
    values = [(changed or {}).get(c, F.col(c)).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _digest(parts: Sequence[bytes]) -> bytes:
    return sha256(b"".join(parts)).hexdigest().encode()


def _runs(nodes: Sequence[bytes]) -> list[Sequence[bytes]]:
    return [nodes[k : k + RUN] for k in range(0, len(nodes), RUN)]


def _levels(block: pa.Table, levels: int) -> list[list[bytes]]:
    """The digests of a block, leaves first, up to its only top node."""
    found = [block.sort_by("position")["digest"].cast(pa.binary()).to_pylist()]
    for _ in range(min(levels, block["height"][0].as_py())):
        found.append([_digest(run) for run in _runs(found[-1])])
    return found


def _paths(block: pa.Table, message: pa.Table, levels: int) -> list[list[tuple[bytes, bytes]]]:
    """The path of every node of the block, by position; ``message`` holds that of its top node."""
    paths = [[(step["before"], step["after"]) for step in message["path"][0].as_py()]]
    for level in reversed(_levels(block, levels)[:-1]):
        paths = [
            [(b"".join(run[:k]), b"".join(run[k + 1 :])), *path]
            for run, path in zip(_runs(level), paths, strict=True) for k in range(len(run))
        ]
    return paths


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` (``tree, height, position, digest``), then the top nodes of their blocks, then
    those of these, until every tree has come to its root."""
    def top(block: pa.Table) -> pa.Table:
        position = block["position"][0].as_py() // RUN**levels
        height = max(0, block["height"][0].as_py() - levels)
        return pa.table({"tree": block["tree"][:1], "height": pa.array([height], pa.int32()), "position": [position],
                         "digest": [_levels(block, levels)[-1][0].decode()]})

    tables = [nodes]
    while len(tables) == 1 or tables[-1].where("height > 0").limit(1).count():
        blocks = tables[-1].select("tree", "height", "position", "digest").groupBy("tree", _block(levels))
        tables.append(stored(blocks.applyInArrow(top, "tree string, height int, position long, digest string")))
    return tables


def _block(levels: int) -> Column:
    return F.floor(F.col("position") / RUN**levels).alias("block")


def _descend(nodes: DataFrame, messages: DataFrame, levels: int, finish, columns: str) -> DataFrame:
    """Rows made by ``finish(block, paths, message)`` from the nodes of each block, by position."""
    def delivered(block: pa.Table, message: pa.Table) -> pa.Table:
        return finish(block.sort_by("position"), _paths(block, message, levels), message)

    return nodes.groupBy("tree", _block(levels)).cogroup(messages.groupBy("tree", "position")).applyInArrow(delivered, columns)


def _pass_on(block: pa.Table, paths: list, message: pa.Table) -> pa.Table:
    steps = pa.array([[{"before": b, "after": a} for b, a in path] for path in paths],
                     pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))
    subroot = pa.array([message["subroot"][0].as_py()] * len(paths), pa.string())
    return pa.table({"tree": block["tree"], "position": block["position"], "path": steps, "subroot": subroot})


def _prove(block: pa.Table, paths: list, message: pa.Table) -> pa.Table:
    proofs, folded = [], []
    for leaf, path in zip(block["presented"].cast(pa.binary()).to_pylist(), paths, strict=True):
        proofs.append(_digest([part for step in path for part in step]).decode())
        folded.append(reduce(lambda node, step: _digest([step[0], node, step[1]]), path, leaf).decode())
    subroot = pa.array([message["subroot"][0].as_py()] * len(paths), pa.string())
    return pa.table({"id": block["id"], "leaf": block["digest"], "subroot": subroot, "proof_sha256": pa.array(proofs, pa.string()),
                     "folded_root": pa.array(folded, pa.string())})


def _with_height(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the number of levels above the leaves of their tree."""
    size = nodes.groupBy(F.col("tree").alias("of")).agg(F.count("*").alias("size"))
    height = reduce(Column.__add__, [(F.col("size") > RUN**k).cast("int") for k in range(15)])
    return nodes.join(size.select("of", height.alias("height")), F.col("tree").eqNullSafe(F.col("of"))).drop("of")


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``leaves``
    (``tree, id, leaf, presented``).

    The leaves of a tree stand in the order of their ids (null first, equal ids by digest).
    Every ``RUN`` consecutive nodes become the digest of theirs until one is left, the
    tree's ``subroot``; the subroots, by name (null first), likewise become the ``root``. The
    proof lists a leaf's siblings up to the root. ``folded_root`` is computed from it and
    the leaf now ``presented``, and the row is ``verified`` if that is the root. ``levels`` are
    climbed between two shuffles.

    Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    named = leaves.select(F.col("tree").cast("string"), "id", F.col("leaf").alias("digest"), "presented")
    placed = _with_height(with_ordinal(named, ["id", "digest"], "position", group_by=["tree"]))
    trees = _climb(placed, levels)
    roots = with_ordinal(trees[-1].select(F.col("tree").alias("name"), "digest"), ["name"], "position")
    top = _climb(_with_height(roots.withColumn("tree", F.lit(None).cast("string"))), levels)
    root = top[-1].select("digest").first()

    columns = f"tree string, position long, path {PATH}, subroot string"
    messages = top[-1].select("tree", "position", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"))
    for nodes in reversed(top[:-1]):
        messages = _descend(nodes.select("tree", "height", "position", "digest"), messages, levels, _pass_on, columns)
    messages = messages.join(roots, "position").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path",
                                                       F.col("digest").alias("subroot"))
    for nodes in reversed(trees[1:-1]):
        messages = _descend(nodes, messages, levels, _pass_on, columns)
    kind = named.schema["id"].dataType.simpleString()
    proofs = _descend(placed, stored(messages), levels, _prove, f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    known = F.lit(root[0] if root else None).cast("string")
    return proofs.select("id", "leaf", "subroot", known.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == known).alias("verified"))


def manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by source, checked against a copy in which the texts of about
    every fifth document were changed to lower case."""
    docs = table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = row_digest(columns, {"text": F.translate("text", ascii_uppercase, ascii_lowercase)})
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("id"), row_digest(columns).alias("leaf"),
                         F.when(tampered, lowered).alias("changed"))
    leaves = leaves.withColumn("presented", F.coalesce("changed", "leaf")).drop("changed")
    return manifest(leaves).withColumnRenamed("id", "doc_id")
