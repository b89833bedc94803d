import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grown(nodes):
    """All levels of a plain tree over a list of digests."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i : i + 8])) for i in range(0, len(last), 8)])
    return levels


def beside(levels, place):
    found = []
    for level in levels[:-1]:
        first = place // 8 * 8
        found.append(("".join(level[first:place]), "".join(level[place + 1 : first + 8])))
        place //= 8
    return found


def plain_proofs(rows):
    """Every row's subroot, root and path, from lists in memory."""
    groups = {}
    for key, order, digest in rows:
        groups.setdefault(key, []).append((order is not None, order or 0, digest))
    keys = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [grown([digest for *_, digest in sorted(groups[k])]) for k in keys]
    top = grown([tree[-1][0] for tree in trees])
    return sorted(
        (leaf, tree[-1][0], top[-1][0], beside(tree, i) + beside(top, g))
        for g, tree in enumerate(trees) for i, leaf in enumerate(tree[0])
    )


def made(spark, rows):
    return spark.createDataFrame(rows, "grp string, ord long, leaf string").withColumns({c: F.lit("x") for c in ("row", "index", "tree", "place", "size", "digest")})


@pytest.mark.parametrize("groups", [1, 3, 20])
def test_proofs_equal_a_plain_tree_and_lead_to_the_root(spark, groups):
    rnd = random.Random(groups)
    names = [None, "", "é", "z"] + [f"g{i}" for i in range(20)]
    # One group holds most rows; some groups have a single one.
    rows = [(names[0 if i % 3 else i % groups], i // 2 if i % 50 else None, sha(str(rnd.random()))) for i in range(700)]
    rows += [rows[5]] * 20 + [(names[groups - 1], 9999, sha("last"))]
    manifest = merkle.build(made(spark, rows), "leaf", "grp", "ord")
    proofs = merkle.proofs(manifest).withColumn("root", merkle.folded(F.col("digest"), F.col("path"))).collect()
    got = sorted((r.digest, r.subroot, r.root, [(p.before, p.after) for p in r.path]) for r in proofs)
    assert got == plain_proofs(rows)
    assert {r.root for r in proofs} == {manifest.root} and all(r.row.leaf == r.digest for r in proofs)


def test_proofs_of_some_rows(spark):
    rows = [("a" if i % 4 else "b", i, sha(str(i))) for i in range(300)]
    manifest = merkle.build(made(spark, rows), "leaf", "grp", "ord")
    some = merkle.proofs(manifest, manifest.leaves.where("row.ord IN (7, 8, 299)"))
    every = merkle.proofs(manifest).where("row.ord IN (7, 8, 299)")
    assert sorted(some.collect()) == sorted(every.collect()) and some.count() == 3
    path = some.first().path
    assert some.select(merkle.path_digest(F.col("path"))).first()[0] == sha("".join(p.before + p.after for p in path))


def test_a_single_row_and_none(spark):
    manifest = merkle.build(made(spark, [(None, None, sha("only"))]), "leaf", "grp", "ord")
    (only,) = merkle.proofs(manifest).collect()
    assert manifest.root == only.subroot == only.digest == sha("only") and only.path == []
    empty = merkle.build(made(spark, []), "leaf", "grp", "ord")
    assert empty.root is None and merkle.proofs(empty).collect() == []


def test_row_digests_tell_values_apart(spark):
    rows = [(None, "a"), ("", "a"), ("-", "a"), ("a", None), ("1:a", "é"), ("1", ":aé")]
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    read = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert found == [sha(read(a) + read(b)) for a, b in rows] and len(set(found)) == len(rows)
