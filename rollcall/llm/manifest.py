"""Merkle manifests of a dataset: one root over all rows, and a proof for each row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.ordered import positions
from rollcall.session import checkpointed

ARITY = 16
LEVELS = 2                # levels that one task builds at a time
BLOCK = ARITY ** LEVELS   # nodes below one such aligned block
PATH = "array<struct<before: string, after: string>>"  # siblings on both sides, from the lowest level up
NODE_PATHS = f"tree string, place long, subroot string, above {PATH}"


def row_digest(columns: Iterable[Column | str]) -> Column:
    """SHA-256 of the values: each as its UTF-8 length, a colon and its text, or '-' for null."""
    def part(c: Column | str) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


class Node(NamedTuple):
    """A node of a persistent tree: it never changes, so versions can share it."""

    digest: str
    children: tuple[Node, ...] = ()

    @classmethod
    def above(cls, children: tuple[Node, ...]) -> Node:
        return cls(hashlib.sha256("".join([c.digest for c in children]).encode()).hexdigest(), children)

    def replaced(self, turns: list[int], leaf: str) -> Node:
        """The version in which the leaf reached by ``turns`` is ``leaf``; only the nodes above it are new."""
        if not turns:
            return Node(leaf)
        at, children = turns[0], self.children
        return Node.above((*children[:at], children[at].replaced(turns[1:], leaf), *children[at + 1:]))

    def siblings(self, turns: list[int]) -> list[tuple[str, str]]:
        """Digests left and right of the path along ``turns``, joined, from the leaf up."""
        found, node = [], self
        for at in turns:
            digests = [c.digest for c in node.children]
            found.append(("".join(digests[:at]), "".join(digests[at + 1:])))
            node = node.children[at]
        return found[::-1]


def _tree(digests: list[str], whole: bool) -> tuple[Node, int]:
    """The tree over a block and its height: ``LEVELS``, or for a block that is ``whole`` as many as it needs."""
    row, height = tuple(map(Node, digests)), 0
    while len(row) > 1 if whole else height < LEVELS:
        row = tuple(Node.above(row[i:i + ARITY]) for i in range(0, len(row), ARITY))
        height += 1
    return row[0], height


def _turns(place: int, height: int) -> list[int]:
    return [place // ARITY ** level % ARITY for level in reversed(range(height))]


def _climb(nodes: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Build the trees over ``nodes`` (tree, place, digest) block by block.

    Returns, for each level of blocks, its nodes and the trees (tree, digest)
    that end there, and the roots of all trees.
    """
    def block(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        digests = group["digest"].to_pylist()
        return pa.table({"tree": group["tree"][:1], "place": [group["place"][0].as_py() // BLOCK],
                         "digest": [_tree(digests, False)[0].digest], "alone": [_tree(digests, True)[0].digest]})

    levels, roots = [], None
    while not nodes.isEmpty():
        blocks = checkpointed(nodes.groupBy("tree", (F.col("place") / BLOCK).cast("long")).applyInArrow(
            block, "tree string, place long, digest string, alone string"))
        wider = blocks.where("place = 1").select("tree")
        first = blocks.where("place = 0")
        ended = first.join(wider, "tree", "left_anti").select("tree", F.col("alone").alias("digest"))
        levels.append((nodes, ended))
        roots = ended if roots is None else roots.unionByName(ended)
        nodes = (blocks.where("place > 0").unionByName(first.join(wider, "tree", "left_semi"))
                 .select("tree", "place", "digest"))
    return levels, roots


def _below(nodes: DataFrame, blocks: DataFrame, step, schema: str) -> DataFrame:
    """Apply ``step`` to each block's nodes and its row of ``blocks`` (tree, place, subroot, above, whole)."""
    return nodes.groupBy("tree", (F.col("place") / BLOCK).cast("long")).cogroup(
        blocks.groupBy("tree", "place")).applyInArrow(step, schema)


def _paths(nodes: pa.Table, block: pa.Table) -> pa.Table:
    """The siblings from each node of a block up to the root."""
    nodes, block = nodes.sort_by("place"), block.to_pylist()[0]
    tree, height = _tree(nodes["digest"].to_pylist(), block["whole"])
    above = [[{"before": b, "after": a} for b, a in tree.siblings(_turns(i, height))] + block["above"]
             for i in range(nodes.num_rows)]
    return pa.table({"tree": nodes["tree"], "place": nodes["place"],
                     "subroot": pa.array([block["subroot"]] * len(above), pa.string()),
                     "above": pa.array(above, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})


def _descend(levels: list[tuple[DataFrame, DataFrame]], trees: DataFrame) -> DataFrame:
    """Carry the path above each of ``trees`` (tree, subroot, above) down to its lowest blocks."""
    blocks = None
    for nodes, ended in reversed(levels):
        if blocks is not None:
            blocks = checkpointed(_below(below, blocks, _paths, NODE_PATHS)).withColumn("whole", F.lit(False))
        ends = ended.select("tree").join(trees, "tree").select(
            "tree", F.lit(0).cast("long").alias("place"), "subroot", "above", F.lit(True).alias("whole"))
        blocks = ends if blocks is None else ends.unionByName(blocks)
        below = nodes
    return blocks


def proofs(rows: DataFrame) -> DataFrame:
    """Build the Merkle tree over ``rows`` (part, id, leaf, changed) and check every row against its root.

    Rows are leaves, ordered by ``id`` within each ``part``. Every 16 neighbours
    are hashed together (SHA-256 of their hexadecimal digests) until one node is
    left, the part's subroot; subroots, ordered by part, make the root alike.
    ``changed`` is the digest of the row as it is now, null where it is unchanged.

    Returns part, id, leaf, subroot, root, ``proof_sha256`` (hash of the sibling
    digests from the leaf up), ``folded_root`` (the root that follows from the
    row as it is now) and ``verified`` (whether that is the root).

    Trees are built in aligned blocks of 256 nodes, each a task's group, level
    by level. Each row gets a version of its block's tree that shares all nodes
    but those above the row; the version is then carried up along the block's
    own siblings, which is where blocks of other tasks come in.

    A null part comes first, a null id too; rows with equal ids are ordered by
    digest. An empty table gives an empty result.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))
    numbered = checkpointed(positions(checkpointed(rows.select("part", "id", "leaf", "changed", part.alias("tree"))),
                                      ["id", "leaf"], ["tree"], "place"))
    nodes = numbered.select("tree", "place", F.col("leaf").alias("digest"))
    levels, subroots = _climb(nodes)
    if subroots is None:
        text = F.lit("")
        return rows.select("part", "id", "leaf", *[text.alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")],
                           F.lit(True).alias("verified")).limit(0)
    trunk = checkpointed(positions(subroots, ["tree"], out="place"))
    upper_levels, top = _climb(trunk.select(F.lit("").alias("tree"), "place", "digest"))
    root = top.first().digest
    start = top.select("tree", F.col("digest").alias("subroot"), F.array().cast(PATH).alias("above"))
    places = _below(upper_levels[0][0], _descend(upper_levels, start), _paths, NODE_PATHS)
    trees = checkpointed(trunk.join(places.select("place", "above"), "place").select(
        "tree", F.col("digest").alias("subroot"), "above"))

    def check(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves, path = leaves.sort_by("place"), block.to_pylist()[0]
        tree, height = _tree(leaves["leaf"].to_pylist(), path["whole"])
        above = "".join([s["before"] + s["after"] for s in path["above"]])
        proof, folded = [], []
        for i, (leaf, changed) in enumerate(zip(leaves["leaf"].to_pylist(), leaves["changed"].to_pylist())):
            turns = _turns(i, height)
            own = "".join([before + after for before, after in tree.siblings(turns)])
            proof.append(hashlib.sha256((own + above).encode()).hexdigest())
            digest = tree.replaced(turns, changed or leaf).digest
            for step in path["above"]:
                digest = hashlib.sha256((step["before"] + digest + step["after"]).encode()).hexdigest()
            folded.append(digest)
        return pa.table({"part": leaves["part"], "id": leaves["id"], "leaf": leaves["leaf"],
                         "subroot": pa.array([path["subroot"]] * len(proof), pa.string()),
                         "proof_sha256": pa.array(proof, pa.string()), "folded_root": pa.array(folded, pa.string())})

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    checked = _below(numbered, _descend(levels, trees), check, f"part {types['part']}, id {types['id']}, leaf string, "
                     "subroot string, proof_sha256 string, folded_root string")
    return checked.select("part", "id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
                          (F.col("folded_root") == root).alias("verified"))
