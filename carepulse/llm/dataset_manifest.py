"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Rows are leaves. Those of a partition value (such as a language) form a tree:
every eight nodes in a row become the SHA-256 digest of their digests, until
one is left. The roots of these trees, in order of their values, form a last
tree in the same way, and its root stands for the whole dataset.

A parent keeps a copy of its hash state before each child's slot. To see which
root a changed row would lead to, the state before its slot is taken up again
and fed with the new digest and the siblings to the right, level by level.

Trees are built in blocks of 512 nodes, one small task each: a block's root is
a node of the next, 512 times smaller tier. So a tree of any size, or one that
holds most of the rows, spreads over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import stored

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
_WIDTH = 64
"""Bytes of a digest in hexadecimal."""
_NODE = "tree string, place long, size long, digest string"
_WAY = "tree string, place long, subroot string, root string, left array<string>, right array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values: each as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """The digest of up to eight children, with the hash state before each of their slots."""

    def __init__(self, children: list[bytes]):
        self.children = b"".join(children)
        self.before = []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def step(self, slot: int) -> Step:
        at = slot * _WIDTH
        return Step(self.children[:at], self.children[at + _WIDTH :], self.before[slot])


class Step:
    """One level of the way from a node to the root: its siblings, and the state before its slot."""

    def __init__(self, left: bytes, right: bytes, before=None):
        self.left, self.right = left, right
        self.before = before or hashlib.sha256(left)

    def fold(self, digest: bytes) -> bytes:
        """The parent's digest if the node's were ``digest``."""
        state = self.before.copy()
        state.update(digest + self.right)
        return state.hexdigest().encode()


class Block:
    """A block of neighbouring nodes of a tree that has ``size`` nodes at this tier."""

    def __init__(self, digests: list[str], size: int):
        nodes = [d.encode() for d in digests]
        self.levels: list[list[Parent]] = []
        while len(self.levels) < BLOCK_LEVELS and size > 1:
            self.levels.append([Parent(nodes[a : a + FANOUT]) for a in range(0, len(nodes), FANOUT)])
            nodes = [parent.digest for parent in self.levels[-1]]
            size = -(-size // FANOUT)
        self.root = nodes[0].decode()

    def steps(self, at: int) -> list[Step]:
        out = []
        for parents in self.levels:
            out.append(parents[at // FANOUT].step(at % FANOUT))
            at //= FANOUT
        return out


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``place`` in their ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted across the cluster and written; the sizes of the written
    parts then say how many rows of a tree come before each part.
    """
    keys = ["tree", *order]
    ranged = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)),
        "manifest-order",
    )
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        F.col("tree").alias("of"), F.col("part").alias("in"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return (
        ranged.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
        .withColumn("place", F.col("at") + F.col("shift"))
        .select(*rows.columns, "place", "size")
    )


def _in_blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")


def _sorted_block(table: pa.Table) -> tuple[pa.Table, Block]:
    table = table.sort_by("place")
    return table, Block(table["digest"].to_pylist(), table["size"][0].as_py())


def _block_root(table: pa.Table) -> pa.Table:
    table, block = _sorted_block(table)
    tree, place, size = (table[name][0].as_py() for name in ("tree", "place", "size"))
    return pa.table({
        "tree": pa.array([tree], pa.string()), "place": [place // BLOCK], "size": [-(-size // BLOCK)], "digest": [block.root]
    })


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the roots of their blocks and so on, up to one node for each tree."""
    tiers = [nodes]
    while True:
        above = stored(_in_blocks(tiers[-1].select("tree", "place", "size", "digest")).applyInArrow(_block_root, _NODE), "manifest-nodes")
        tiers.append(above)
        if (above.agg(F.max("size")).first()[0] or 1) == 1:
            return tiers


def _way_up(nodes: pa.Table, above: pa.Table) -> tuple[pa.Table, Iterator[list[Step]]]:
    """Nodes of a block in order, and for each all steps from it to the root."""
    nodes, block = _sorted_block(nodes)
    sides = zip(above["left"][0].as_py(), above["right"][0].as_py(), strict=True)
    over = [Step(left.encode(), right.encode()) for left, right in sides]
    return nodes, (block.steps(at) + over for at in range(len(nodes)))


def _ways(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings on the way to the root for every node, given those of the next tier's nodes.

    Nodes with a ``name`` are roots of trees; their ways are returned under that name.
    """
    trees = "name" in nodes.columns

    def down(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, ways = _way_up(nodes, above)
        same = lambda value, kind: pa.array([value] * len(nodes), kind)
        sides = [([s.left.decode() for s in way], [s.right.decode() for s in way]) for way in ways]
        return pa.table({
            "tree": nodes["name"] if trees else nodes["tree"],
            "place": same(0, pa.int64()) if trees else nodes["place"],
            "subroot": nodes["digest"] if trees else same(above["subroot"][0].as_py(), pa.string()),
            "root": same(above["root"][0].as_py(), pa.string()),
            "left": pa.array([left for left, _ in sides], pa.list_(pa.string())),
            "right": pa.array([right for _, right in sides], pa.list_(pa.string())),
        })

    return _in_blocks(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(down, _WAY)


def _audit_block(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, ways = _way_up(nodes, above)
    root = above["root"][0].as_py()
    proofs, folded = [], []
    for current, steps in zip(nodes["current"].to_pylist(), ways, strict=True):
        proofs.append(hashlib.sha256(b"".join([s.left + s.right for s in steps])).hexdigest())
        digest = current.encode()
        for step in steps:
            digest = step.fold(digest)
        folded.append(digest.decode())
    same = lambda value: pa.array([value] * len(nodes), pa.string())
    return pa.table({
        "doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": same(above["subroot"][0].as_py()),
        "root": same(root), "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded],
    })


def audit_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and fold each row's current digest up to its root.

    ``rows`` has ``doc_id`` (a whole number), ``tree`` (a text: the value whose
    rows form one tree), ``digest`` (the row as recorded) and ``current`` (the
    row as found now; the same digest if nothing changed). Returns for each row
    doc_id, leaf, subroot (the root of its tree), root, proof_sha256 (of all
    siblings on the way to the root), folded_root and verified.

    Null ids come first and equal ids are ordered by digest; all keep their own
    rows. A null ``tree`` is a tree of its own and comes before all others. The
    root of a single row is its own digest. No rows give no rows.
    """
    rows = rows.select("tree", F.col("doc_id").cast("long").alias("doc_id"), "digest", "current")
    leaves = stored(_placed(rows, ["doc_id", "digest"]), "manifest-leaves")
    tiers = _tiers(leaves)
    # the roots of all trees are the leaves of the last tree
    roots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    last = _tiers(stored(_placed(roots, ["name"]), "manifest-roots"))
    none = F.array().cast("array<string>")
    ways = last[-1].select(
        "tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"),
        none.alias("left"), none.alias("right"),
    )
    for nodes in [*last[-2::-1], *tiers[-2:0:-1]]:
        ways = _ways(nodes, ways)
    ways = stored(ways, "manifest-ways")
    return (
        _in_blocks(leaves).cogroup(ways.groupBy("tree", "place"))
        .applyInArrow(_audit_block, "doc_id long, leaf string, subroot string, root string, "
                      "proof_sha256 string, folded_root string, verified boolean")
    )
