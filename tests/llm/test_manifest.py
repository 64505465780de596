"""The Merkle manifest against a plain recursive version, on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cellwatch.llm.manifest import check_documents, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash int, node string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def plain_tree(nodes):
    """The top of the tree and each node's siblings, level by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, below = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for i, group in enumerate(members[at:at + 3]):
                for leaf in group:
                    proofs[leaf].append((run[:i], run[i + 1:]))
            above.append(digest(*run))
            below.append(sum(members[at:at + 3], []))
        nodes, members = above, below
    return nodes[0], proofs


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, proof, folded root) for each row, whose copy lost its line breaks."""
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        members = sorted((row for row in rows if row[1] == source),
                         key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row)))
        trees.append((members, *plain_tree([plain_leaf(row) for row in members])))
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    out = []
    for (members, subroot, proofs), above in zip(trees, upper):
        for row, proof in zip(members, proofs):
            folded = plain_leaf((*row[:4], row[4] and row[4].replace("\n", "")))
            for left, right in proof + above:
                folded = digest(*left, folded, *right)
            siblings = [node for left, right in proof + above for node in left + right]
            out.append((row[0], plain_leaf(row), subroot, root, digest(*siblings), folded, folded == root))
    return out


def checked(spark, rows, **options):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    without_breaks = F.replace("text", F.lit("\n"), F.lit(""))
    leaves = documents.select("doc_id", "source", row_digest().alias("hash"),
                              row_digest(text=without_breaks).alias("found"), F.lit("x").alias("place"))
    return [tuple(row) for row in check_documents(leaves, **options).collect()]


def order(rows):
    return sorted(rows, key=lambda row: tuple(map(str, row)))


@pytest.mark.parametrize("stride", [1, 2, 8])
def test_equals_plain_tree(spark, stride):
    rows = [(i, f"s{i % 7 if i % 2 else 0}", "en", i, f"line {i}\nend" if i % 3 else "one line", 1, "n") for i in range(90)]
    rows += [(90, None, None, None, None, None, None), (91, None, None, 0, "", 1, "n"), (92, "é", "fr", 5, "é\n\n", 1, "n"),
             (93, "", "fr", 5, "long " * 50_000 + "\n", 1, "n"), (None, "s0", "en", 1, "x", 1, "n"),
             (5, "s5", "en", 1, "another with this id", 1, "n"), (6, "s0", "en", 6, "one line", 1, "n")]
    assert order(checked(spark, rows, stride=stride)) == order(plain_manifest(rows))


def test_lone_document_and_none(spark):
    lone = [(1, None, "en", 3, "a\nb", 1, "n")]
    assert checked(spark, lone) == plain_manifest(lone)
    assert checked(spark, []) == []
