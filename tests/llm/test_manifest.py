"""The manifest against a tree built in one piece, with odd rows and larger groups than one slot array."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from placepulse.llm import manifest

ROWS = "doc_id long, source string, lang string, n_chars long, text string, place int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    fields = (row[0], row[1], row[2], row[3], row[4])
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def levels(nodes):
    tree = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        tree.append(nodes)
    return tree


def neighbours(tree, place):
    found = ""
    for nodes in tree[:-1]:
        found += nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
        place //= 2
    return found


def manifest_in_one_piece(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    languages = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {
        lang: [leaf_of(r) for r in sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))]
        for lang, own in groups.items()
    }
    ids = {leaf_of(row): row[0] for row in rows}
    trees = {lang: levels(own) for lang, own in leaves.items()}
    top = levels([trees[lang][-1][0] for lang in languages])
    return [
        (str(ids[leaf]), leaf, trees[lang][-1][0], top[-1][0], neighbours(trees[lang], i) + neighbours(top, k))
        for k, lang in enumerate(languages)
        for i, leaf in enumerate(leaves[lang])
    ]


def odd_rows():
    chance = random.Random(3)
    edges = [None, 5, 7, -(2**63), 2**63 - 1, -1, -64]
    rows = []
    for i in range(2500):
        doc_id = i if chance.random() < 0.5 else chance.choice([*edges, chance.randint(-(2**62), 2**62)])
        lang = chance.choice([None, "", "en", "de", "é"]) if chance.random() < 0.3 else "en"
        rows.append((doc_id, chance.choice([None, "", "s"]), lang, chance.choice([None, 1]), chance.choice([None, "", "ü" * 50]), 0))
    # Many equal rows without any value, and a language with a single row.
    return [*rows, *[(None, None, None, None, None, 0)] * 1500, (4, "a", "zz", 1, "t", 0)]


def test_manifest_matches_a_tree_built_in_one_piece(spark):
    rows = odd_rows()
    found = manifest.build_manifest(spark.createDataFrame(rows, ROWS)).collect()
    assert all(r.verified and r.folded_root == r.root for r in found)
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found)
    assert got == sorted(manifest_in_one_piece(rows))


def test_changed_rows_are_not_verified(spark):
    docs = spark.createDataFrame([(i, "s", "en", i, "t", 0) for i in range(9)], ROWS)
    # Row 4 is presented with another length, made up for the test.
    presented = F.when(F.col("doc_id") == 4, manifest.leaf_digest(n_chars=F.lit(5))).otherwise(manifest.leaf_digest())
    found = manifest.build_manifest(docs, presented).collect()
    assert [r.doc_id for r in found if not r.verified] == [4]
    assert manifest.build_manifest(docs.limit(0)).count() == 0
