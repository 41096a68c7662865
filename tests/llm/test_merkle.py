import hashlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes, ways):
    """The root of a list of nodes, and the digests beside each node's way up."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k // ways * ways
            steps[i].append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + ways])))
            at[i] = k // ways
        nodes = [digest(*nodes[i:i + ways]) for i in range(0, len(nodes), ways)]
    return nodes[0], steps


def plain_manifest(rows, ways):
    """(doc_id, source, leaf, subroot, root, path) of rows of (doc_id, source, text)."""
    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([g[2] for g in sorted(groups[s], key=lambda g: g[:3])], ways) for s in names}
    root, above = tree([trees[s][0] for s in names], ways)
    return [(g[3], s, g[2], trees[s][0], root, steps + above[i]) for i, s in enumerate(names)
            for g, steps in zip(sorted(groups[s], key=lambda g: g[:3]), trees[s][1])]


@pytest.mark.parametrize("ways", [2, 3])
def test_manifest_equals_a_tree_built_in_memory(documents, ways):
    rows = documents.select("doc_id", "source", "text").union(documents.select(F.lit(None), "source", "text").limit(7))
    want = plain_manifest([tuple(r) for r in rows.collect()], ways)
    got = merkle.manifest(rows.withColumn("place", F.lit("own")), ["doc_id", "source", "text"], ways=ways).collect()
    seen = [(r.doc_id, r.source, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got]
    assert sorted(seen, key=repr) == sorted(want, key=repr)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_rows_are_found_and_others_are_not(documents):
    damaged = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("x"))).otherwise(F.col("text"))
    found = merkle.manifest(documents.withColumn("copy", damaged), ["doc_id", "text"], received={"text": "copy"})
    wrong = {r.doc_id for r in found.where("not verified").collect()}
    assert wrong == {r.doc_id for r in documents.where("doc_id % 3 = 0 and text is not null").collect()}


def test_small_datasets(spark, no_documents):
    columns = ["doc_id", "source", "text"]
    assert merkle.manifest(no_documents, columns).count() == 0
    one = merkle.manifest(spark.createDataFrame([(1, None, "é")], "doc_id long, source string, text string"), columns) \
        .select("*", merkle.proof_digest().alias("proof")).first()
    assert one.leaf == one.subroot == one.root == leaf(1, None, "é") and one.path == [] and one.proof == digest()
