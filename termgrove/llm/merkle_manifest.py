"""A Merkle manifest of a dataset: one digest that vouches for every document.

Every document is a leaf. The leaves of a source, in order of their ids, form a tree in
which each node is the digest of up to 16 neighbours; the tops of these trees form one more
tree, whose top is the root. A document can be checked against the root with nothing but
its proof: the digests beside its path to the root.

Proofs are drawn up for many documents at once (an octopus multiproof). Leaves are cut into
runs of ``LEAVES_PER_RUN`` neighbours, whatever the size of their sources. A run knows all
nodes above its own leaves except a few at its two ends, so the missing coordinates are
listed, each once, and fetched with one join; the run then derives the nodes that its
proofs share and expands each document's own proof from them.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.operators.joins import checked_side
from termgrove.operators.ranking import global_rank, running_sum
from termgrove.session import cut_lineage

WIDTH = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES_PER_RUN = WIDTH**3

_LEVELS = 15  # enough for 16 ** 15 leaves
_TOP = ""  # name of the tree over all sources; a source's own tree has a longer name


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 in hex of a row's values, each as byte count, colon and text; a null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _depth(size: Column) -> Column:
    """Levels above the leaves of a tree: how often its nodes are joined until one is left."""
    return sum((F.when(size > WIDTH**k, 1).otherwise(0) for k in range(_LEVELS)), F.lit(0))


def _joined(nodes: DataFrame) -> DataFrame:
    """The next level: the digest of each 16 neighbours. No group has more than 16 rows."""
    children = F.array_sort(F.collect_list(F.struct("place", "digest")))
    parent = F.floor(F.col("place") / WIDTH).cast("long").alias("place")
    joined = nodes.groupBy("tree", "depth", parent).agg(F.sha2(F.concat_ws("", F.transform(children, lambda c: c["digest"])), 256).alias("digest"))
    return joined.select("tree", "depth", "place", "digest")


def _all_levels(leaves: DataFrame) -> DataFrame:
    """Nodes of every level of all trees, ``(tree, depth, level, place, digest)``, from their leaves.

    Each level is saved before the next is built on it: a sixteenth of the rows at most,
    and as many levels as the largest tree has.
    """
    level, nodes = 0, leaves.select("tree", "depth", "place", "digest")
    found = nodes.withColumn("level", F.lit(0))
    for level in range(1, (leaves.agg(F.max("depth")).first()[0] or 0) + 1):
        nodes = _joined(nodes.where(F.col("depth") >= level)).transform(cut_lineage)
        found = found.unionByName(nodes.withColumn("level", F.lit(level)))
    return found


@dataclass
class Manifest:
    """Leaves with their places, and the nodes of all trees.

    ``leaves``: the given columns, ``tree, place, size`` (of its source's tree), ``source_place``
    and ``n_sources`` (place in and size of the top tree), ``run``. ``nodes``: ``tree, level,
    place, digest``. ``root`` is None for a dataset without rows.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def build_manifest(leaves: DataFrame) -> Manifest:
    """Build the trees over ``(doc_id, source, leaf, ...)``, one row per document.

    Sources are ordered by their UTF-8 bytes, null first; leaves by ``doc_id``, null first,
    rows with the same id by their digests. A source of any size is sorted by many tasks.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))).transform(cut_lineage)
    extra = [F.col(c).asc() for c in leaves.columns if c not in ("doc_id", "source", "leaf")]
    ranked = global_rank(named, ["tree"], [F.col("doc_id").asc_nulls_first(), F.col("leaf").asc(), *extra], "place")
    ranked = ranked.withColumn("place", F.col("place") - 1).transform(cut_lineage)

    sizes = checked_side(named.groupBy("tree").agg(F.count("*").alias("size")))
    sized = ranked.join(sizes, "tree")
    below = _all_levels(sized.select("tree", _depth(F.col("size")).alias("depth"), "place", F.col("leaf").alias("digest")))
    tops = below.where("level = depth").select("tree", "digest").join(sizes, "tree").withColumn("top", F.lit(_TOP))
    sources = running_sum(tops, ["top"], [F.col("tree").asc()], "size", "source_place", "end").transform(cut_lineage)
    n_sources = sources.count()
    top_leaves = sources.select(F.lit(_TOP).alias("tree"), _depth(F.lit(n_sources)).alias("depth"), (F.col("source_place") - 1).alias("place"), "digest")
    above = _all_levels(top_leaves)
    root = above.where("level = depth").select("digest").first()

    places = sources.select("tree", "size", (F.col("source_place") - 1).alias("source_place"), (F.col("end") - F.col("size")).alias("before"))
    run = F.floor((F.col("before") + F.col("place")) / LEAVES_PER_RUN).cast("long").alias("run")
    placed = ranked.join(checked_side(places), "tree").select(*leaves.columns, "tree", "place", "size", "source_place", F.lit(n_sources).cast("long").alias("n_sources"), run)
    nodes = below.unionByName(above).select("tree", "level", "place", "digest")
    return Manifest(placed, nodes, root["digest"] if root else None)


def missing_nodes(leaves: DataFrame) -> DataFrame:
    """Coordinates that each run lacks for its proofs, each once: ``(run, tree, level, place)``.

    A run holds neighbouring leaves of a tree, so at every level it can derive one stretch
    of nodes and lacks only those that share a parent with the stretch's first or last one.
    """
    own = leaves.groupBy("run", "tree").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.first("size").alias("size"))
    top = leaves.groupBy("run").agg(F.min("source_place").alias("first"), F.max("source_place").alias("last"), F.first("n_sources").alias("size"))
    spans = own.unionByName(top.withColumn("tree", F.lit(_TOP)))
    levels = spans.withColumn("depth", _depth(F.col("size"))).where("depth > 0").select("*", F.explode(F.expr("sequence(0, depth - 1)")).alias("level"))
    scale = F.pow(F.lit(float(WIDTH)), "level")  # a power of two: division by it is exact up to 2 ** 53 leaves
    first, last, end = (F.floor(F.col(c) / scale).cast("long") for c in ("first", "last", "size_before"))
    spans = levels.withColumn("size_before", F.col("size") - 1).select("run", "tree", "level", first.alias("first"), last.alias("last"), end.alias("end"))
    before = "IF(first % 16 > 0, sequence(first - first % 16, first - 1), array())"
    after = "IF(last % 16 < 15 AND last < end, sequence(last + 1, least(last - last % 16 + 15, end)), array())"
    return spans.select("run", "tree", "level", F.explode(F.expr(f"concat({before}, {after})")).alias("place"))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class RunOfLeaves:
    """The part of the trees that one run of leaves needs, and the proofs drawn from it.

    A node is ``(tree, level, place)``; the top node of a source's tree is a leaf of the top tree.
    """

    def __init__(self, leaves: list[dict], fetched: list[dict]):
        self.size = {leaf["tree"]: leaf["size"] for leaf in leaves} | {_TOP: leaves[0]["n_sources"]}
        self.source_place = {leaf["tree"]: leaf["source_place"] for leaf in leaves}
        self.tree_at = {place: tree for tree, place in self.source_place.items()}
        self.digests = {(n["tree"], n["level"], n["place"]): n["digest"] for n in fetched}
        self.digests |= {(leaf["tree"], 0, leaf["place"]): leaf["leaf"] for leaf in leaves}
        self.parent, self.siblings = functools.cache(self._parent), functools.cache(self._siblings)
        self.beside, self.folded = functools.cache(self._beside), functools.cache(self._folded)

    def _n_nodes(self, tree: str, level: int) -> int:
        return -(-self.size[tree] // WIDTH**level)

    def _parent(self, node: tuple) -> tuple | None:
        tree, level, place = node
        if self._n_nodes(tree, level) > 1:
            return tree, level + 1, place // WIDTH
        return (_TOP, 0, self.source_place[tree]) if tree != _TOP else None

    def _siblings(self, node: tuple) -> tuple[str, str]:
        """Digests joined before and after a node in its parent."""
        tree, level, place = node
        if self._n_nodes(tree, level) == 1:
            return "", ""
        first = place - place % WIDTH
        run = [(tree, level, k) for k in range(first, min(first + WIDTH, self._n_nodes(tree, level)))]
        return "".join(map(self.known, run[: place - first])), "".join(map(self.known, run[place - first + 1 :]))

    def known(self, node: tuple) -> str:
        """A node's digest: a leaf's own, a fetched one, or derived from the nodes below."""
        if node not in self.digests:
            tree, level, place = node
            if tree == _TOP and level == 0:
                below, depth = self.tree_at[place], 0
                while self._n_nodes(below, depth) > 1:
                    depth += 1
                self.digests[node] = self.known((below, depth, 0))
            else:
                children = range(place * WIDTH, min((place + 1) * WIDTH, self._n_nodes(tree, level - 1)))
                self.digests[node] = _digest("".join(self.known((tree, level - 1, k)) for k in children))
        return self.digests[node]

    def _beside(self, node: tuple | None) -> str:
        """A node's proof: all digests beside its path to the root, from below."""
        return "".join(self.siblings(node)) + self.beside(self.parent(node)) if node else ""

    def top_of(self, tree: str) -> str:
        return self.known((_TOP, 0, self.source_place[tree]))

    def _folded(self, node: tuple, digest: str) -> str:
        """The root that follows from a node's digest and its proof."""
        parent, (before, after) = self.parent(node), self.siblings(node)
        if not parent:
            return digest
        alone = parent[0] != node[0]  # a source's top goes into the top tree as it is
        return self.folded(parent, digest if alone else _digest(before + digest + after))


def _proofs(columns: list[str], root: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The function that checks the leaves of one run with the nodes fetched for it."""

    def check(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        rows = leaves.to_pylist()
        if not rows:
            return pa.table({c: pa.array([], pa.string()) for c in ("subroot", "proof_sha256", "folded_root")})
        run = RunOfLeaves(rows, fetched.to_pylist())
        nodes = [(row["tree"], 0, row["place"]) for row in rows]
        folded = [run.folded(node, row["found"]) for node, row in zip(nodes, rows)]
        found = {
            "subroot": [run.top_of(row["tree"]) for row in rows],
            "root": [root] * len(rows),
            "proof_sha256": [_digest(run.beside(node)) for node in nodes],
            "folded_root": folded,
            "verified": [f == root for f in folded],
        }
        return pa.table({**{c: leaves[c] for c in columns}, **found})

    return check


def verify_documents(docs: DataFrame, found_text: str) -> DataFrame:
    """Check the text that was found for each document against the manifest of ``docs``.

    ``docs`` has ``doc_id, source, lang, n_chars, text`` as recorded, and in the column
    ``found_text`` the text as it is read now. Returns one row per document: ``doc_id``;
    ``leaf``, ``subroot`` and ``root`` of the recorded data; ``proof_sha256``, the digest of
    its proof; ``folded_root``, what follows from the proof and the text found; and
    ``verified``, whether that is the root. Nulls in any column are values of their own, and
    repeated rows are leaves of their own. No documents give no rows.
    """
    now = [F.col(found_text) if f == "text" else F.col(f) for f in FIELDS]
    same = F.col("text").eqNullSafe(F.col(found_text))
    leaf = leaf_digest(*map(F.col, FIELDS)).alias("leaf")
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), leaf, F.when(~same, leaf_digest(*now)).alias("found"))
    manifest = build_manifest(leaves)
    placed = manifest.leaves.withColumn("found", F.coalesce("found", "leaf"))
    fetched = missing_nodes(manifest.leaves).join(manifest.nodes, ["tree", "level", "place"]).toDF("tree", "level", "place", "for_run", "digest")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return placed.groupBy("run").cogroup(fetched.groupBy("for_run")).applyInArrow(_proofs(["doc_id", "leaf"], manifest.root), schema)
