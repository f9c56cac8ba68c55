"""A Merkle manifest of a dataset: one digest for all rows, and a proof of each row against it.

Rows are the leaves of a tree for each source, and the sources' roots are the leaves of one more
tree. Every node is the digest of up to ``FANOUT`` nodes below it. The trees are built in aligned
blocks of ``BLOCK`` nodes, each in a task of its own, and the blocks' roots are the nodes of the
next stage. The tree is persistent: a changed leaf gives a new version that has copies of the
leaf's ancestors and shares every other node. A block copies those inside it, and the version
goes on through the blocks above.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmerge.operators.ordering import running_offsets
from fleetmerge.session import stage

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT**LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

#: What stands before and after a node in its run, for each level on the way up.
Path = list[tuple[str, str]]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(values: list[Column]) -> Column:
    """The digest of a row: each value with its length in bytes before it, ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class BlockTree:
    """The nodes over one block. ``full``: the tree goes on beside this block, so all levels are built."""

    def __init__(self, leaves: list[str], full: bool):
        self.levels = [leaves]
        while len(self.levels[-1]) > 1 or (full and len(self.levels) <= LEVELS):
            below = self.levels[-1]
            self.levels.append([digest("".join(below[at : at + FANOUT])) for at in range(0, len(below), FANOUT)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, at: int) -> Path:
        """The siblings of leaf ``at`` and of its ancestors inside the block."""
        found = []
        for level in self.levels[:-1]:
            run = at - at % FANOUT
            found.append(("".join(level[run:at]), "".join(level[at + 1 : run + FANOUT])))
            at //= FANOUT
        return found


def new_version(leaf: str, path: Path) -> list[str]:
    """The nodes that differ if ``leaf`` stands at the lower end of ``path``: itself, and its ancestors to the root."""
    nodes = [leaf]
    for left, right in path:
        nodes.append(digest(f"{left}{nodes[-1]}{right}"))
    return nodes


_TREE = ["given", "source"]
_PATH = "array<struct<left:string,right:string>>"


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The stages of some trees, from ``nodes`` (the tree's columns, ``position``, ``node``) to their roots."""

    def roots(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        tree = BlockTree(block.sort_values("position")["node"].tolist(), key[2] > 0)
        return pd.DataFrame({"given": [key[0]], "source": [key[1]], "position": [key[2]], "node": [tree.root]})

    stages = [nodes]
    while not stages[1:] or stages[-1].where("position > 0").limit(1).count():
        blocks = stages[-1].select(*_TREE, "position", "node").groupBy(*_TREE, F.floor(F.col("position") / BLOCK).alias("block"))
        stages.append(stage(blocks.applyInPandas(roots, "given boolean, source string, position bigint, node string"), "merkle-roots"))
    return stages


def _descend(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``path`` from each node of the lowest of ``stages`` to the very top; ``tops`` has that of each tree's root."""

    def extend(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree = BlockTree(block["node"].tolist(), key[2] > 0)
        upper = [(step["left"], step["right"]) for step in above["path"].iloc[0]]
        paths = [[{"left": left, "right": right} for left, right in tree.path(at) + upper] for at in range(len(block))]
        return pd.DataFrame({"given": key[0], "source": key[1], "position": block["position"], "path": paths})

    paths = tops
    for nodes in reversed(stages):
        blocks = nodes.groupBy(*_TREE, F.floor(F.col("position") / BLOCK).alias("block"))
        paths = blocks.cogroup(paths.groupBy(*_TREE, "position")).applyInPandas(extend, f"given boolean, source string, position bigint, path {_PATH}")
    return paths


def build_manifest(leaves: DataFrame) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, version`` for each of ``leaves`` (``source, doc_id, leaf, changed``).

    ``subroot`` is the root over the leaf's source, in order of ``doc_id``, and ``root`` the one over
    all sources. ``proof_sha256`` is a digest of all siblings from the leaf to the root. ``version``
    has the nodes that a tree with ``changed`` in place of ``leaf`` has of its own, the last being its
    root; without a change they are those of the present tree. A null source is a source of its own
    and the first; leaves without ``doc_id`` come first, equal ones in order of their digests. An
    empty table has no root and gives an empty manifest.
    """
    named = leaves.select(F.col("source").isNotNull().alias("given"), F.coalesce("source", F.lit("")).alias("source"), "doc_id", F.col("leaf").alias("node"), F.coalesce("changed", "leaf").alias("changed"))
    placed = stage(running_offsets(stage(named, "leaves"), _TREE, ["doc_id", "node", "changed"], F.lit(1), "position"), "placed-leaves")
    trees = _grow(placed)
    subroots = trees[-1].select(*_TREE, "node")

    one = [F.lit(True).alias("given"), F.lit("").alias("source")]
    ordered = running_offsets(subroots.withColumn("_all", F.lit(0)), ["_all"], _TREE, F.lit(1), "position")
    ordered = stage(ordered.select(F.struct(*_TREE).alias("tree"), *one, "position", "node"), "subroots")
    over_all = _grow(ordered)
    root = over_all[-1].select(F.col("node").alias("root"))
    top = over_all[-1].select(*_TREE, "position", F.array().cast(_PATH).alias("path"))
    over_sources = stage(_descend(over_all[:-1], top), "source-paths")
    tops = ordered.join(over_sources.select("position", "path"), "position").crossJoin(F.broadcast(root))  # the root is one row
    tops = stage(tops.select("tree.given", "tree.source", F.lit(0).cast("bigint").alias("position"), "path", F.col("node").alias("subroot"), "root"), "tops")
    paths = _descend(trees[1:-1], tops.select(*_TREE, "position", "path")).join(tops.select(*_TREE, "subroot", "root"), _TREE)

    def prove(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("position"), above.iloc[0]
        tree = BlockTree(block["node"].tolist(), key[2] > 0)
        upper = [(step["left"], step["right"]) for step in top["path"]]
        proofs, versions = [], []
        for at, changed in enumerate(block["changed"]):
            path = tree.path(at) + upper
            proofs.append(digest("".join(left + right for left, right in path)))
            versions.append(new_version(changed, path))
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": top["subroot"], "root": top["root"], "proof_sha256": proofs, "version": versions})

    blocks = placed.select(*_TREE, "position", "doc_id", "node", "changed").groupBy(*_TREE, F.floor(F.col("position") / BLOCK).alias("block"))
    return blocks.cogroup(paths.groupBy(*_TREE, "position")).applyInPandas(
        prove, f"doc_id {dict(leaves.dtypes)['doc_id']}, leaf string, subroot string, root string, proof_sha256 string, version array<string>"
    )


def check_delivery(docs: DataFrame, delivered: str) -> DataFrame:
    """Whether each row of ``docs`` still fits the manifest with the text in column ``delivered``.

    ``folded_root`` is the root of the tree's version with the delivered row in it. It equals ``root``
    only if the row is unchanged; then ``verified`` is true.
    """
    as_is = [F.col(name) for name in FIELDS]
    same = F.col("text").eqNullSafe(F.col(delivered))
    leaves = docs.select("source", "doc_id", row_digest(as_is).alias("leaf"), F.when(~same, row_digest([*as_is[:-1], F.col(delivered)])).alias("changed"))
    folded = F.element_at("version", -1)
    return build_manifest(leaves).select("doc_id", "leaf", "subroot", "root", "proof_sha256", folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
