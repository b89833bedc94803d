"""A manifest of a dataset as a Merkle tree, with proofs for its rows.

Every row is a leaf. Leaves of a group are hashed together in runs of eight, and
their digests again, up to one digest for the group; those of all groups are
hashed the same way up to the root. What is stored is content-addressed: a
record for each inner node, from its digest to its children's. A proof is found
from the root down. The digits of a leaf's rank tell which child to take on each
level, and the children beside it are what the proof needs. Leaves that share a
node share the way there, so each level has an eighth of the rows of the next.

Two datasets with the same root are equal, and a single row can be checked
against the root without reading any other.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import numbered, written
from tillroll.operators.joins import broadcast_if_small

# Bits of a rank that choose among the children of a node.
DIGIT = 3
HEX = 64
PATH = "array<struct<before:string,after:string>>"


class Manifest(NamedTuple):
    """``root``: the digest of the whole dataset, None without rows.
    ``records``: ``(digest, children)``, the latter's digests in a row.
    ``groups``: ``(tree, level, subroot)``.
    ``leaves``: ``(row, tree, place)``, each row as a struct of its columns."""

    root: str | None
    records: DataFrame
    groups: DataFrame
    leaves: DataFrame


def row_digest(*values: Column) -> Column:
    """The digest of a row's values. Each counts with its length in UTF-8 bytes,
    so that no two rows read alike; a missing one is a dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _grown(nodes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Hash the nodes ``(tree, place, size, digest)`` of many trees up to their
    tops, where ``size`` is the number of nodes of the tree on this level.
    Returns the tops ``(tree, level, digest)`` and the records of all inner
    nodes, None if there are none."""
    tops, records, level = [], [], 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "digest"))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return reduce(DataFrame.unionAll, tops), reduce(DataFrame.unionAll, records) if records else None
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        parents = nodes.groupBy(
            "tree", F.shiftright("place", DIGIT).alias("place"), F.shiftright(F.col("size") + (1 << DIGIT) - 1, DIGIT).alias("size")
        ).agg(F.array_join(run["digest"], "").alias("children"))
        nodes = written(parents.withColumn("digest", F.sha2("children", 256)), "manifest-level")
        records.append(nodes.select("digest", "children"))
        level += 1


def build(rows: DataFrame, digest_col: str, group_col: str, order_col: str) -> Manifest:
    """The manifest of ``rows``, whose digests are in ``digest_col``.

    Groups are ordered by their value, missing ones first, and the rows of a
    group by ``order_col``, missing ones first; ties go by digest, so that the
    root does not depend on how the rows are stored. Repeated rows are leaves of
    their own.
    """
    leaves = numbered(written(rows, "manifest-rows"), *[F.col(f"`{c}`") for c in (group_col, order_col, digest_col)])
    leaves = leaves.withColumn("group", F.struct(F.col(f"row.`{group_col}`").alias("value")))
    sizes = leaves.groupBy("group").agg(F.min("index").alias("first"), F.count("*").alias("size"))
    groups = written(numbered(sizes, F.col("group")).select("row.*", F.col("index").alias("tree")), "manifest-groups")
    placed = leaves.join(broadcast_if_small(groups), "group").select("row", "tree", (F.col("index") - F.col("first")).alias("place"), "size")
    tops, records = _grown(placed.select("tree", "place", "size", F.col(f"row.`{digest_col}`").alias("digest")))
    tops = written(tops, "manifest-tops")
    subroots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).alias("size"), "digest")
    root, upper = _grown(subroots)
    top = root.first()
    found = [r for r in (records, upper) if r is not None]
    empty = rows.sparkSession.createDataFrame([], "digest string, children string")
    # Equal subtrees have one record.
    stored = written(reduce(DataFrame.unionAll, found, empty).dropDuplicates(["digest"]), "manifest-records")
    return Manifest(top and top["digest"], stored, tops.withColumnRenamed("digest", "subroot"), placed.select("row", "tree", "place"))


def _descended(tops: DataFrame, records: DataFrame, wanted: DataFrame) -> DataFrame:
    """Ways from the tops ``(tree, level, digest, path)`` down to the leaves
    ``wanted(tree, place, ...)``: the latter with their ``digest`` and ``path``,
    whose first entry lies below the top."""
    step = F.struct(
        F.substring("children", F.lit(1), F.col("digit") * HEX).alias("before"),
        F.substring("children", (F.col("digit") + 1) * HEX + 1, F.lit(HEX << DIGIT)).alias("after"),
    )
    deepest = tops.agg(F.max("level")).first()[0] or 0
    others = [c for c in wanted.columns if c not in ("tree", "place")]
    at = tops.where(F.col("level") == deepest).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path")
    for level in range(deepest, 0, -1):
        # What is wanted on the next level: inner nodes once, leaves as they are.
        below = wanted if level == 1 else wanted.select("tree", F.shiftright("place", DIGIT * (level - 1)).alias("place")).distinct()
        below = below.withColumnRenamed("place", "next").withColumn("place", F.shiftright("next", DIGIT))
        found = at.join(records, "digest").drop("digest").join(below, ["tree", "place"])
        found = found.withColumn("digit", F.col("next").bitwiseAND((1 << DIGIT) - 1).cast("int"))
        at = found.select(
            "tree",
            F.col("next").alias("place"),
            F.substring("children", F.col("digit") * HEX + 1, F.lit(HEX)).alias("digest"),
            F.array_append("path", step).alias("path"),
            *(others if level == 1 else []),
        )
        new = tops.where(F.col("level") == level - 1).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path")
        at = at.unionByName(new.join(wanted, ["tree", "place"])) if level == 1 else written(at.unionByName(new), "manifest-way")
    return at if deepest else at.join(wanted, ["tree", "place"])


def proofs(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """``(row, digest, subroot, path)`` for the leaves ``wanted``, which are some
    of the manifest's (default: all).

    ``path`` holds, from the leaf up to the root, the digests beside the way:
    those ``before`` and ``after`` it in their run, each in a row. The only leaf
    of the only group has an empty path. An empty manifest has no proofs.
    """
    leaves = manifest.leaves if wanted is None else wanted
    groups, none = manifest.groups, F.array().cast(PATH).alias("path")
    session = groups.sparkSession
    width = groups.count()
    depth = 0
    while 1 << DIGIT * depth < width:
        depth += 1
    top = session.createDataFrame([(0, depth, manifest.root)] if width else [], "tree long, level int, digest string").withColumn("path", none)
    trees = groups.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "level")
    ways = _descended(top, manifest.records, trees).select(F.col("place").alias("tree"), "level", "digest", "path")
    ways = written(ways, "manifest-ways")
    found = _descended(ways, manifest.records, leaves)
    subroots = broadcast_if_small(groups.select("tree", "subroot"))
    return found.join(subroots, "tree").select("row", "digest", "subroot", F.reverse("path").alias("path"))


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.reduce(path, digest, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """The digest of all digests on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)
