"""Merkle manifest against a plain version."""

import hashlib

from pyspark.sql import functions as F

from ledgerlens.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The top of a tree and, for each leaf, the siblings before and after its ancestor at every level."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, above_members = [], []
        for k in range(0, len(digests), 16):
            run = digests[k : k + 16]
            for j, below in enumerate(members[k : k + 16]):
                for i in below:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
            above.append(sha("".join(run)))
            above_members.append(sum(members[k : k + 16], []))
        digests, members = above, above_members
    return digests[0], paths


def expected(rows):
    sources = {}
    for number, source, text in rows:
        sources.setdefault(source, []).append((number is not None, number or 0, row_digest(number, source, text), number))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = [tree([leaf[2] for leaf in sorted(sources[name], key=lambda x: x[:3])]) for name in names]
    root, above = tree([top for top, _ in tops])
    out = []
    for name, (top, paths), upper in zip(names, tops, above):
        out += [(leaf[3], leaf[2], top, root, path + upper)
                for leaf, path in zip(sorted(sources[name], key=lambda x: x[:3]), paths)]
    return out


def proven(spark, rows):
    leaves = spark.createDataFrame(rows, "doc_id long, source string, text string").select(
        "doc_id", "source", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"),
        F.lit("kept").alias("place"))
    return manifest.prove_rows(leaves, "source", "doc_id", "leaf")


def test_paths_equal_a_plain_tree(spark):
    # Runs of 1, 16, 17 and 300 leaves, a null and an empty source, null and repeated ids, repeated rows.
    rows = [(i, "hot", f"text {i}") for i in range(300)] + [(i, "é", None) for i in range(1000, 1017)]
    rows += [(i, "", "") for i in range(2000, 2016)] + [(5000, None, "alone"), (None, "Z", "x"), (7, "Z", "y"), (7, "Z", "y"), (7, "Z", "a")]
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path], r.place) for r in proven(spark, rows).collect()]
    assert sorted(map(str, got)) == sorted(str((*row, "kept")) for row in expected(rows))


def test_only_a_changed_leaf_fails_its_proof(spark):
    rows = proven(spark, [(i, str(i % 3), "Text") for i in range(50)])
    other = F.when(F.col("doc_id") == 7, manifest.row_digest(F.lit("changed"))).otherwise(F.col("leaf"))
    failed = rows.where(manifest.folded_root(other, F.col("path")) != F.col("root"))
    assert [r.doc_id for r in failed.collect()] == [7]


def test_empty_table_has_no_proofs(spark):
    assert proven(spark, []).count() == 0
