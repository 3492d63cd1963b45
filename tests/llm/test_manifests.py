"""The Merkle manifest against a tree built row by row. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from siteworks.llm.manifests import fold, leaf_digest, manifest, proof_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The last node over some digests, and each one's siblings from the lowest level to the highest."""
    proofs, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    proofs[leaf] += [digests[j] for j in run if j != i]
        digests, groups = [sha("".join(digests[i] for i in r)) for r in runs], [[x for i in r for x in groups[i]] for r in runs]
    return digests[0], proofs


def brute_force(rows):
    """Each row's leaf, subroot, root and proof."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for row in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), sha("".join(map(field, r))))):
        leaves.setdefault(row[1], []).append((row[0], sha("".join(map(field, row)))))
    subtrees = [tree([leaf for _, leaf in group]) for group in leaves.values()]
    root, upper = tree([top for top, _ in subtrees])
    return sorted((str(key), leaf, top, root, sha("".join(proof + above)))
                  for group, (top, proofs), above in zip(leaves.values(), subtrees, upper) for (key, leaf), proof in zip(group, proofs))


def many_rows():
    sizes = {None: 9, "": 1, "a": 1, "b": 8, "c": 64, "d": 65, "e": 130, "é": 7, "z": 2, "ä": 17}
    return [(i * 7 % 1009, lang, f"Text {i}é" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("rows", [
    many_rows(), [(1, "a", "x")], [(1, "a", "x"), (2, "b", "x")], [(None, None, None)] * 2 + [(3, "a", ""), (3, "a", "b"), (3, "a", "b")]])
def test_manifest_matches_a_tree_built_row_by_row(spark, rows):
    docs = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("path", F.lit(1)).withColumn("tree", F.lit(2))
    leaf = leaf_digest(F.col("id"), F.col("lang"), F.col("text"))
    changed = docs.withColumn("found", leaf_digest(F.col("id"), F.col("lang"), F.lower("text")))
    found = manifest(changed, leaf, "lang", "id", keep=["found"]).select(
        "*", proof_digest(F.col("path")).alias("proof"), fold(F.col("leaf"), F.col("path")).alias("same"),
        fold(F.col("found"), F.col("path")).alias("other")).collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof) for r in found) == brute_force(rows)
    assert all(r.same == r.root and (r.other == r.root) == (r.found == r.leaf) for r in found)


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "id long, lang string")
    assert manifest(docs, leaf_digest(F.col("id")), "lang", "id").collect() == []
