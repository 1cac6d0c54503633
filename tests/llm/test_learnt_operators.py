"""Toxicity, near-duplicates and nearest neighbours: held-out accuracy and brute force."""

from __future__ import annotations

import numpy as np

from placepulse.llm import near_duplicates, neighbours, toxicity


def invented(chance, words=60):
    """Random words, spelt with letters for digits."""
    digits = str.maketrans("0123456789", "abcdefghij")
    return " ".join(str(i).translate(digits) for i in chance.integers(0, 4000, words))


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark):
    chance = np.random.default_rng(1)
    toxic = chance.random(1500) < 0.2
    # "grr" and "bah" stand in for insults.
    texts = [invented(chance) + (" grr bah" if t else "") for t in toxic]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)] + [(None, None, 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 2], "doc_id long, toxic int")
    found = toxicity.score_texts(docs, toxicity.fit_on(docs, labels)).where(toxicity.held_out()).collect()
    assert len(found) > 300
    assert np.mean([r.predicted == int(toxic[r.doc_id]) for r in found]) > 0.98
    empty = toxicity.fit_on(docs.limit(0), labels.limit(0))
    assert 0 <= empty.score(None) <= 1


def test_toxicity_takes_one_text_for_a_repeated_id(spark):
    rows = [(1, f"text {'x' * (i % 3 + 1)}") for i in range(300)] + [(2, "other"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert toxicity.draw(docs, docs.select("doc_id"), 10) == [("text", "x"), ("other",), ()]


def test_a_node_of_near_copies_returns_fewer_pairs_than_rows():
    chance = np.random.default_rng(3)
    tokens = np.tile(chance.integers(0, 2**16, near_duplicates.TOKENS, dtype=np.uint16), (200, 1))
    tokens[np.arange(200), chance.integers(0, near_duplicates.TOKENS, 200)] += 1
    links, more = near_duplicates.propose_links(np.arange(200), np.full(200, 50), tokens, 0.8)
    assert more and len(links) == 199
    reached = {0}
    for _ in links:
        reached |= {end for a, b, _ in links if a in reached or b in reached for end in (a, b)}
    assert reached == set(range(200))


def test_near_duplicates_match_brute_force(spark):
    chance = np.random.default_rng(2)
    texts: list[str | None] = [None, "", "one", "ONE", "one two"]
    for _ in range(60):
        base = invented(chance).split()
        for _ in range(int(chance.integers(1, 6))):
            copy = list(base)
            for place in chance.integers(0, 60, int(chance.integers(0, 5))):
                copy[place] = "x"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs, shingle_words=2).collect()}
    sets = [set(near_duplicates.shingle_set(t, 2).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and len(one & other) >= 0.8 * len(one | other) - 1e-9:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_large_nodes_keep_groups_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 20)
    chance = np.random.default_rng(4)
    base = invented(chance, 200).split()
    texts = []
    for _ in range(150):
        copy = list(base)
        for place in chance.integers(0, 200, 4):
            copy[place] = f"x{chance.integers(0, 10**9)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(docs, shingle_words=2).collect()
    assert {r.component_id for r in found} == {0}


def varied(chance, base, most):
    """A copy of a list of words with fewer than ``most`` of them replaced."""
    copy = list(base)
    for place in chance.integers(0, len(base), int(chance.integers(0, most))):
        copy[place] = f"x{chance.integers(0, 10**9)}"
    return copy


def linked_groups(texts):
    """The smallest index that exact links between sets of words reach, for every text."""
    group = np.arange(len(texts))
    sets = [set(t) for t in texts]
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if group[i] != group[j] and len(one & other) >= 0.8 * len(one | other) - 1e-9:
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    return group.tolist()


def grouped(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(docs, shingle_words=1).collect()
    return [r.component_id for r in sorted(found, key=lambda r: r.doc_id)]


def test_families_with_few_links_between_them_are_one_group(spark):
    chance = np.random.default_rng(6)
    texts = []
    for family in range(30):
        base = [f"w{family}x{i}" for i in range(200)]
        sister = base[:-20] + [f"v{family}x{i}" for i in range(20)]
        texts += [varied(chance, words, 12) for words in (base, sister) for _ in range(12)]
    assert grouped(spark, texts) == linked_groups(texts)


def test_outer_members_of_large_nodes_find_their_only_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 20)
    chance = np.random.default_rng(7)
    base = [f"w{i}" for i in range(200)]
    texts = [varied(chance, base, 12) for _ in range(150)]
    # Each outer text is a changed copy of one member, too far from most others.
    texts += [[*texts[i][:-20], *(f"v{i}x{k}" for k in range(20))] for i in range(0, 150, 3)]
    assert grouped(spark, texts) == linked_groups(texts)


def test_neighbours_reach_the_recall_of_brute_force(spark):
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(30, 16))
    vectors = centres[chance.integers(0, 30, 1500)] + 0.4 * chance.normal(size=(1500, 16))
    vectors[7] = vectors[3] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16), (9005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    units = neighbours.unit(vectors)
    hits = 0
    for i in range(0, 1500, 50):
        close = units @ units[i]
        close[i] = -2
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == i)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in own} & set(np.argsort(-close)[:5].tolist()))
    assert hits >= 0.9 * 30 * 5
    assert [v for _, v in sorted((r.rank, r.vec_id) for r in found if r.query_id == 50)][:2] == [3, 7]


def test_few_vectors_return_all_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(few, few.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [2, 1]
    assert neighbours.nearest_neighbours(few.limit(0), few).count() == 0
