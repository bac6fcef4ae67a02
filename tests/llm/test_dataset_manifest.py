"""Dataset manifests against a plain tree in Python."""

import hashlib

from pyspark.sql import functions as F

from carepulse.llm.dataset_manifest import audit_rows, row_digest


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(nodes):
    """The root, and for each leaf its siblings to the left and right, from its own level up."""
    ways, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for at in groups[k]:
                    ways[at].append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
        groups = [[x for k in run for x in groups[k]] for run in runs]
        nodes = [digest(nodes[k] for k in run) for run in runs]
    return nodes[0], ways


def findings(rows):
    """What an audit of (doc_id, tree, digest, current) rows finds."""
    names = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {name: sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for name in names}
    trees = {name: tree([r[2] for r in own[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    out = []
    for name, over in zip(names, above, strict=True):
        for (doc_id, _, recorded, now), way in zip(own[name], trees[name][1], strict=True):
            for left, right in way + over:
                now = digest([*left, now, *right])
            proof = digest(x for left, right in way + over for x in left + right)
            out.append((doc_id, recorded, trees[name][0], root, proof, now, now == root))
    return sorted(out, key=repr)


def test_equals_a_plain_tree(spark):
    rows = [(k % 590, "a", leaf(k), leaf(k + k % 2)) for k in range(600)]
    rows += [(k, f"tree {k}", leaf(k), leaf(k)) for k in range(20)] + [(None, None, leaf(None), leaf("x")), (1, "ß", leaf(1), leaf(1))]
    rows += [(7, "b", leaf("copy"), leaf("copy"))] * 9
    frame = spark.createDataFrame(rows, "doc_id int, tree string, digest string, current string")
    got = audit_rows(frame.withColumn("place", F.lit(3)).repartition(5))
    assert sorted(map(tuple, got.collect()), key=repr) == findings(rows)


def test_no_rows_and_one_row(spark):
    schema = "doc_id long, tree string, digest string, current string"
    assert audit_rows(spark.createDataFrame([], schema)).count() == 0
    alone = audit_rows(spark.createDataFrame([(1, "a", leaf(1), leaf(2))], schema)).first()
    assert alone.root == alone.subroot == leaf(1) and alone.folded_root == leaf(2) and not alone.verified
    assert alone.proof_sha256 == digest([])


def test_row_digest_counts_bytes(spark):
    row = spark.createDataFrame([(5, "é", None, "")], "a long, b string, c string, d string")
    assert row.select(row_digest(*map(F.col, "abcd"))).first()[0] == leaf(5, "é", None, "")
