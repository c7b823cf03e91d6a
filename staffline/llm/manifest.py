"""A Merkle manifest of a table: one hash that changes with any value of any row.

Each row is a leaf. The leaves of a source, in the order of their ids, form a tree in
which every run of 16 nodes has one parent; the roots of the sources form another tree
of the same kind. A parent keeps a copy of its hash state before each child. To see
what a changed child does, the copy is resumed with the new hash and the children to
the right of it; those to the left are never hashed again.

A tree grows in blocks of 256 nodes, each built in one task, so no task ever holds
more than a block and the few parents above it.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.order import numbered
from staffline.llm.tables import staged

WIDTH = 16
#: Levels of parents that one task builds, and the nodes below them.
LEVELS = 2
BLOCK = WIDTH**LEVELS

_NODES = "tree long, place long, size long, digest string"
#: The children of every parent from a node's own to the top of its tree.
_PATHS = "tree long, place long, top string, path array<array<string>>"


def row_digest(columns: list[Column]) -> Column:
    """The hex SHA-256 of a row: ``-`` for a null, else the number of UTF-8 bytes of a
    value, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


class Parent:
    """The hash of some nodes, with a copy of its state before each of them."""

    def __init__(self, children: list[bytes]):
        state, self.children, self.states = sha256(), children, []
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, child: bytes) -> bytes:
        """The hash with ``child`` in place of the node at ``slot``."""
        state = self.states[slot].copy()
        state.update(b"".join([child, *self.children[slot + 1 :]]))
        return state.hexdigest().encode()

    def others(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1 :])


def _grow(nodes: pd.DataFrame) -> tuple[list[bytes], list[list[Parent]]]:
    """The nodes of a block in order, and the levels of parents over them."""
    digests = [d.encode() for d in nodes.sort_values("place")["digest"]]
    row, levels, size = digests, [], nodes["size"].iloc[0]
    while size > 1 and len(levels) < LEVELS:
        levels.append([Parent(row[i : i + WIDTH]) for i in range(0, len(row), WIDTH)])
        row, size = [p.digest for p in levels[-1]], -(-size // WIDTH)
    return digests, levels


def _slots(place: int, levels: int) -> list[int]:
    """Which child a node, its parent and so on are."""
    return [place // WIDTH**level % WIDTH for level in range(levels)]


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    """What remains of a block: a node of the next round."""
    digests, levels = _grow(nodes)
    tree, place, size = nodes[["tree", "place", "size"]].iloc[0]
    top = (levels[-1][0].digest if levels else digests[0]).decode()
    return pd.DataFrame({"tree": [tree], "place": [place // BLOCK], "size": [-(-size // BLOCK)], "digest": [top]})


def _extend(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The path of each node of a block, given that of the block."""
    digests, levels = _grow(nodes)
    rest, top = [list(run) for run in above["path"].iloc[0]], above["top"].iloc[0]
    runs = [[[c.decode() for c in parent.children] for parent in level] for level in levels]
    paths = [[row[i // WIDTH ** (n + 1)] for n, row in enumerate(runs)] + rest for i in range(len(digests))]
    places = nodes["place"].sort_values()
    return pd.DataFrame({"tree": nodes["tree"].iloc[0], "place": places.to_numpy(), "top": top, "path": paths})


def _block(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK).alias("block")


def _block_paths(nodes: DataFrame, largest: int) -> DataFrame:
    """The path of every block of ``nodes``, whose largest tree has ``largest`` nodes:
    ``tree``, ``place`` (the block's number), ``top`` and ``path``."""
    tops = staged(nodes.select("tree", "place", "size", "digest").groupBy("tree", _block()).applyInPandas(_top, _NODES), "manifest")
    if largest <= BLOCK:
        none = F.array().cast("array<array<string>>")
        return tops.select("tree", "place", F.col("digest").alias("top"), none.alias("path"))
    return _node_paths(tops, _block_paths(tops, -(-largest // BLOCK)))


def _node_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The path of every node, from those of their blocks."""
    blocks = above.groupBy("tree", F.col("place").alias("block"))
    return staged(nodes.groupBy("tree", _block()).cogroup(blocks).applyInPandas(_extend, _PATHS), "manifest-paths")


def _fold(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The proof and the folded root of every leaf of a block."""
    leaves = leaves.sort_values("place")
    digests, levels = _grow(leaves)
    block = above.iloc[0]
    runs = [[c.encode() for c in run] for part in ("path", "root_path") for run in block[part]]
    slots = _slots(block["place"], len(block["path"])) + _slots(block["root_place"], len(block["root_path"]))
    higher = [(Parent(run), slot) for run, slot in zip(runs, slots, strict=True)]
    shared = b"".join(parent.others(slot) for parent, slot in higher)
    proofs, roots = [], []
    for i, node in enumerate(leaves["changed"].fillna(leaves["digest"])):
        own = [(row[i // WIDTH ** (n + 1)], i // WIDTH**n % WIDTH) for n, row in enumerate(levels)]
        proofs.append(sha256(b"".join([*(parent.others(slot) for parent, slot in own), shared])).hexdigest())
        node = node.encode()
        for parent, slot in own + higher:
            node = parent.fold(slot, node)
        roots.append(node.decode())
    out = {"id": leaves["id"], "leaf": leaves["digest"], "subroot": block["top"], "root": block["root"]}
    return pd.DataFrame(out | {"proof_sha256": proofs, "folded_root": roots})


def manifest(
    docs: DataFrame, id_col: str, source_col: str, columns: list[str], changed: dict[str, Column] | None = None
) -> DataFrame:
    """The Merkle tree over the ``columns`` of ``docs``, with a proof for every row.

    ``changed`` gives other values for some columns; ``folded_root`` is the root that a
    row with them would lead to, worked out from the row and its siblings alone. Where
    it equals ``root``, the row is as it was.

    Returns ``id``, ``leaf``, ``subroot`` (of the row's source), ``root``,
    ``proof_sha256`` (the hash of all siblings from the leaf to the root) and
    ``folded_root``. Null is a source of its own and comes first, as does a null id.
    Rows with one source and id are ordered by their hashes, so the root never depends
    on the order of the input. Other columns are ignored. No rows give no rows.
    """
    own = row_digest([F.col(c) for c in columns])
    other = row_digest([(changed or {}).get(c, F.col(c)) for c in columns])
    leaves = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), own.alias("digest"), other.alias("changed")
    )
    leaves = leaves.withColumn("changed", F.expr("nullif(changed, digest)"))
    # Written, so that sorting does not hash every text again.
    leaves = numbered(staged(leaves, "leaves"), "source", ["id", "digest"], "leaves-in-order")
    sources = numbered(leaves.select("source", F.lit(0).alias("all")).distinct(), "all", ["source"], "sources")
    sources = staged(sources.select("source", F.col("place").alias("tree")), "source-trees")
    leaves = leaves.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    leaves = staged(leaves.select("id", "tree", "place", "size", "digest", "changed"), "leaves-in-trees")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    blocks = _block_paths(leaves, largest)

    # The sources' own roots are the nodes of one more tree.
    count = sources.count()
    roots = blocks.where("place = 0").select(
        F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"),
        F.lit(count).cast("long").alias("size"), F.col("top").alias("digest"),
    )
    upper = _node_paths(roots, _block_paths(roots, count)).select(
        F.col("place").alias("tree"), F.col("place").alias("root_place"), F.col("top").alias("root"),
        F.col("path").alias("root_path"),
    )
    above = blocks.join(upper, "tree").groupBy("tree", F.col("place").alias("block"))
    # Ids travel as text, since pandas would round large numbers next to a null.
    texts = leaves.withColumn("id", F.col("id").cast("string")).groupBy("tree", _block())
    proven = texts.cogroup(above).applyInPandas(
        _fold, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proven.withColumn("id", F.col("id").cast(leaves.schema["id"].dataType))
