"""Near-duplicate documents by a chosen-path similarity join.

Each document is the set of its word shingles; the minimum of a set under 128
hash functions gives 128 minwise tokens, of which similar sets share many.
Independent trees split the documents again and again: a node picks one of
the 128 places, sometimes two, and documents with the same token there go to
the same child. Similar documents stay together along some path with a
probability that hardly falls with depth, unrelated ones part at once.
Small nodes are compared exhaustively on the tokens; the best pairs are then
confirmed on the full sets, and confirmed links make groups. Nodes with more
similar pairs than that are compared once more, on the full sets of members
that are near another group, until no link between groups is left.

Documents with equal sets are one row throughout, so copies cost nothing. A
node that stays large holds many documents close to each other: it is
compared in parts that share a few pivots, and only members that are close
to no pivot are split further. Once groups are known, members outside the
node's largest group are compared with all parts of it.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placepulse.llm.batches import map_rows
from placepulse.llm.components import connected_components
from placepulse.sources.sinks import stage_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TOKENS = 128

# Ten trees of depth three, with the estimate's cut-off below, miss one pair in
# 9,000 at a similarity of 0.8.
TREES = 10
DEPTH = 3
# Odds that a node picks a second place: 1.25 children per document make up
# for the fifth of the tokens in which documents at 0.8 differ.
SECOND_PLACE = 0.25
NODE_ROWS = 1000
PIVOTS = 8
# Independent ways down from a large node, so that similar members part no
# more often there than in small ones.
SUBTREES = 3
# Similarity estimated from 128 tokens has a standard error of 0.035: pairs
# from 0.16 below the threshold on are confirmed, members from 0.05 above it on
# are most likely linked to a pivot.
BELOW, ABOVE = 0.16, 0.05
# Partners that each document of a node proposes; nodes with more near pairs return a spanning forest.
PARTNERS = 4
FIRST_LINKS = 3
# A set of more shingles counts as several when blocks of full sets are cut.
LONG_SET = 5000

_WORD = re.compile(b"[^\x20\x09-\x0d]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    # Of bytes, lower() changes A-Z alone.
    words = _WORD.findall((text or "").encode("utf-8", "replace").lower())
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = _mixed(runs * _ODD + hashes[i : i + len(runs)] + np.uint64(i + 1))
    return np.unique(runs)


@functools.cache
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    drawn = np.random.default_rng(20).integers(1, 2**63, (2, TOKENS), dtype=np.uint64)
    return drawn[0] | np.uint64(1), drawn[1]


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The minimum of a non-empty set under each hash function, cut to 16 bits."""
    odd, shift = _multipliers()
    least = np.full(TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start : start + 2048, None] * odd + shift
        np.minimum(least, part.min(axis=0), out=least)
    return (_mixed(least) >> np.uint64(48)).astype(np.uint16)


def children(node: np.ndarray, tokens: np.ndarray) -> list[np.ndarray]:
    """The child nodes of each row: one for every row, a second one for some nodes.

    ``node`` has one value per row, ``tokens`` one row of tokens each. Which
    places a node picks depends on the node alone.
    """
    chosen = []
    rows = np.arange(len(node))
    for turn in (1, 2):
        pick = _mixed(node + np.uint64(turn * int(_ODD) % 2**64))
        place = (pick % np.uint64(TOKENS)).astype(np.int64)
        child = _mixed(pick ^ (tokens[rows, place].astype(np.uint64) * _ODD))
        if turn == 2:
            child = np.where((pick >> np.uint64(40)) < np.uint64(int(SECOND_PLACE * 2**24)), child, 0)
        chosen.append(child)
    return chosen


def descend(node: np.ndarray, row: np.ndarray, tokens: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and rows after following every path ``levels`` down from the given nodes."""
    for _ in range(levels):
        first, second = children(node, tokens[row])
        more = second != 0
        node, row = np.concatenate([first, second[more]]), np.concatenate([row, row[more]])
    return node, row


def shared_tokens(
    sizes: np.ndarray, tokens: np.ndarray, other_sizes: np.ndarray, other_tokens: np.ndarray, similarity: float
) -> np.ndarray:
    """How many tokens each row shares with each other row; 0 where the sizes rule a link out."""
    shared = np.zeros((len(sizes), len(other_sizes)), dtype=np.int16)
    for start in range(0, len(sizes), 32):
        shared[start : start + 32] = (tokens[start : start + 32, None, :] == other_tokens).sum(axis=2)
    # Sets of too different size cannot be similar enough.
    least, most = np.minimum.outer(sizes, other_sizes), np.maximum.outer(sizes, other_sizes)
    shared[least < similarity * most - 1e-9] = 0
    return shared


def propose_links(
    ids: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, similarity: float
) -> tuple[list[tuple[int, int, int]], bool]:
    """The best pairs of a node, with the number of tokens they share, and whether more are near.

    All pairs are compared, and each row proposes its best partners. A node
    with more near pairs than that is compared again by its groups; until then
    a maximum spanning forest connects everything that may be linked, with
    fewer pairs than the node has rows.
    """
    shared = shared_tokens(sizes, tokens, sizes, tokens, similarity)
    np.fill_diagonal(shared, 0)
    least = (similarity - BELOW) * TOKENS
    pairs: set[tuple[int, int]] = set()
    count = min(PARTNERS, len(ids) - 1)
    for i, best in enumerate(np.argpartition(-shared, count - 1, axis=1)[:, :count].tolist()):
        pairs.update((min(i, j), max(i, j)) for j in best if shared[i, j] >= least)
    more = int((shared >= least).sum()) > 2 * len(pairs)
    if more:
        pairs.clear()
        waiting, parent = shared[0].copy(), np.zeros(len(ids), dtype=np.int64)
        waiting[0] = -1
        for _ in range(len(ids) - 1):
            i = int(waiting.argmax())
            if waiting[i] >= least:
                pairs.add((min(i, int(parent[i])), max(i, int(parent[i]))))
            closer = (shared[i] > waiting) & (waiting >= 0)
            waiting[closer], parent[closer] = shared[i][closer], i
            waiting[i] = -1
    links = [(*sorted((int(ids[i]), int(ids[j]))), int(shared[i, j])) for i, j in pairs]
    return links, more


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets, null for empty ones) and tokens."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            shingles = shingle_set(text, shingle_words)
            if len(shingles):
                key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                yield doc_id, len(shingles), key, minwise_tokens(shingles).tobytes()
            else:
                yield doc_id, 0, None, None

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), "text"),
        "doc_id long, n_shingles long, set_key binary, tokens binary",
        run,
    )


def _tokens(values: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=np.uint16).reshape(-1, TOKENS)


def _signed(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def plant_trees(sets: DataFrame) -> DataFrame:
    """The nodes of every tree that each set reaches at depth ``DEPTH``: id, node."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        while own := list(itertools.islice(rows, 2000)):
            ids, tokens = zip(*own, strict=True)
            roots = _mixed(np.arange(1, TREES + 1, dtype=np.uint64) * _ODD)
            node, row = np.tile(roots, len(ids)), np.repeat(np.arange(len(ids)), TREES)
            node, row = descend(node, row, _tokens(tokens), DEPTH)
            yield from zip([ids[i] for i in row.tolist()], _signed(node), strict=True)

    return map_rows(sets.select("id", "tokens"), "id long, node long", run)


def split_further(members: DataFrame) -> DataFrame:
    """Two levels down for members of large nodes that are close to no pivot: id, node, child.

    ``members`` has id, node, tokens and the node's ``pivots``. A member close
    to a pivot gives one row without a child.
    """
    close = (SIMILARITY + ABOVE) * TOKENS

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        while own := list(itertools.islice(rows, 500)):
            ids, nodes, tokens, pivots = zip(*own, strict=True)
            mine = _tokens(tokens)
            near = [((_tokens(p) == mine[i]).sum(axis=1) >= close).any() for i, p in enumerate(pivots)]
            yield from ((ids[i], nodes[i], None) for i, n in enumerate(near) if n)
            loose = np.flatnonzero(~np.array(near))
            if len(loose):
                node = np.array(nodes, dtype=np.int64).view(np.uint64)[loose]
                ways = np.arange(1, SUBTREES + 1, dtype=np.uint64) * _ODD
                child, row = descend(_mixed(np.add.outer(node, ways)).ravel(), np.repeat(loose, SUBTREES), mine, 2)
                for i, c in zip(row.tolist(), _signed(child), strict=True):
                    yield ids[i], nodes[i], c

    return map_rows(members.select("id", "node", "tokens", "pivots"), "id long, node long, child long", run)


def compare_nodes(members: DataFrame, similarity: float) -> DataFrame:
    """Compare the members (id, size, tokens) of every (node, part); returns a, b, shared, crowded.

    A node with more similar pairs than are returned gives a row with its
    name as ``crowded`` and nothing else.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for (node, _), own in itertools.groupby(rows, key=lambda row: row[:2]):
            _, _, ids, sizes, tokens = zip(*own, strict=True)
            if len(ids) > 1:
                links, more = propose_links(np.array(ids), np.array(sizes), _tokens(tokens), similarity)
                yield from ((a, b, shared, None) for a, b, shared in links)
                if more:
                    yield None, None, None, node

    ordered = (
        members.select("node", "part", "id", "size", "tokens")
        .repartition("node", "part")
        .sortWithinPartitions("node", "part")
    )
    return map_rows(ordered, "a long, b long, shared int, crowded long", run)


def candidate_links(sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The best pairs of sets (id, size, tokens), and the members of nodes that hold more.

    The pairs have a, b, shared; the members id, node and ``settled``, which is
    false for those of a large node that its child nodes compare with each other.
    """
    spark = sets.sparkSession
    found, crowded = [], []
    nodes = stage_table(spark, plant_trees(sets), "tree-nodes")
    while True:
        counts = stage_table(spark, nodes.groupBy("node").count().where("count > 1"), "node-counts")
        members = nodes.join(counts, "node").join(sets, "id")
        small = members.where(F.col("count") <= NODE_ROWS).withColumn("part", F.lit(0))
        links = stage_table(spark, compare_nodes(small, similarity), "links")
        found.append(links)
        more = links.where("crowded is not null").select(F.col("crowded").alias("node"))
        crowded.append(nodes.join(more, "node").select("id", "node", F.lit(True).alias("settled")))
        if counts.where(F.col("count") > NODE_ROWS).isEmpty():
            break
        large = stage_table(spark, members.where(F.col("count") > NODE_ROWS), "large-nodes")
        chance = Window.partitionBy("node").orderBy(F.xxhash64("id", "node"), "id")
        pivots = large.withColumn("place", F.row_number().over(chance)).where(F.col("place") <= PIVOTS)
        pivots = stage_table(spark, pivots.drop("place"), "pivots")
        parts = F.ceil(F.col("count") / NODE_ROWS).cast("int")
        everywhere = pivots.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        dealt = large.join(pivots.select("node", "id"), ["node", "id"], "left_anti").withColumn(
            "part", F.pmod(F.xxhash64("id", "node"), parts).cast("int")
        )
        found.append(stage_table(spark, compare_nodes(dealt.unionByName(everywhere), similarity), "links"))
        beside = pivots.groupBy("node").agg(F.collect_list("tokens").alias("pivots"))
        split = stage_table(spark, split_further(large.join(beside, "node")), "split-nodes")
        crowded.append(split.select("id", "node", F.col("child").isNull().alias("settled")).distinct())
        nodes = split.where("child is not null").select("id", F.col("child").alias("node"))
    links = functools.reduce(DataFrame.union, found).where("crowded is null")
    return (
        links.groupBy("a", "b").agg(F.max("shared").alias("shared")),
        functools.reduce(DataFrame.union, crowded),
    )


def crowded_blocks(crowded: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of crowded nodes in blocks that meet every pair of groups: node, block, part, side and the member.

    Of two ends in different groups, one at least is outside the node's
    largest group. These members (side 0) meet all others (side 1), block
    against block; pairs of members that are both not ``settled`` are left to
    the child nodes.
    """
    own = crowded.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    own = own.join(sets.select("id", F.greatest(F.lit(1.0), F.col("size") / LONG_SET).alias("weight")), "id")
    own = stage_table(sets.sparkSession, own, "crowded-nodes")

    def blocks(rows: Column) -> Column:
        return F.ceil(F.sum(rows) / NODE_ROWS).cast("int")

    per_group = own.groupBy("node", "component").agg(
        F.sum("weight").alias("every"), F.sum(F.when(F.col("settled"), F.col("weight")).otherwise(0)).alias("firm")
    )
    home = per_group.groupBy("node").agg(F.max_by("component", F.struct("every", "component")).alias("home"))
    outer = F.col("component") != F.col("home")
    per_node = (
        per_group.join(home, "node")
        .groupBy("node", "home")
        .agg(
            blocks(F.when(outer, F.col("firm")).otherwise(0)).alias("outer_firm"),
            blocks(F.when(outer, F.col("every") - F.col("firm")).otherwise(0)).alias("outer_loose"),
            blocks(F.col("firm")).alias("all_firm"),
            blocks(F.col("every") - F.col("firm")).alias("all_loose"),
        )
        .where("outer_firm + outer_loose > 0 and all_firm > 0")
    )
    own = own.join(per_node, "node").join(sets, "id")

    def dealt(mine: str, others: str) -> tuple[Column, Column]:
        """The block of a member, and the blocks it meets; those of loose members are below 0."""
        place = F.xxhash64("id", "node")
        block = F.when(F.col("settled"), F.pmod(place, F.col(f"{mine}_firm"))).otherwise(
            -1 - F.pmod(place, F.col(f"{mine}_loose"))
        )
        first = F.when(F.col("settled"), -F.col(f"{others}_loose")).otherwise(0)
        last = F.col(f"{others}_firm") - 1
        return block.cast("int"), F.explode(F.when(first <= last, F.sequence(first, last)))

    columns = ["id", "size", "tokens", "component"]
    block, met = dealt("outer", "all")
    left = own.where(outer).select("node", block.alias("block"), met.alias("part"), F.lit(0).alias("side"), *columns)
    block, met = dealt("all", "outer")
    right = own.select("node", met.alias("block"), block.alias("part"), F.lit(1).alias("side"), *columns)
    return left.union(right)


def _sides(rows: Iterator[tuple]) -> Iterator[tuple[tuple, list[tuple], list[tuple]]]:
    """The two sides of every block that has both."""
    for key, own in itertools.groupby(rows, key=lambda row: row[:3]):
        sides = [list(side) for _, side in itertools.groupby(own, key=lambda row: row[3])]
        if len(sides) == 2:
            yield key, *sides


def _near(one: list[tuple], other: list[tuple], similarity: float) -> np.ndarray:
    """Which members of one side may be linked with which of the other, both in different groups."""
    (sizes, tokens, groups), (sizes2, tokens2, groups2) = (
        (np.array([r[5] for r in side]), _tokens(r[6] for r in side), np.array([r[7] for r in side])) for side in (one, other)
    )
    shared = shared_tokens(sizes, tokens, sizes2, tokens2, similarity)
    return (shared >= (similarity - BELOW) * TOKENS) & np.not_equal.outer(groups, groups2)


def in_both(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values a sorted set shares with each of the other sets."""
    values = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    return np.add.reduceat(found, np.cumsum([0, *map(len, others[:-1])]))


def joining_links(one: list[tuple], other: list[tuple], similarity: float) -> Iterator[tuple[int, int]]:
    """Links between the sides that connect groups not connected before; each is confirmed on the full sets."""
    near = _near(one, other, similarity)
    names, places = np.unique([r[7] for r in (*one, *other)], return_inverse=True)
    group, own = np.arange(len(names)), places[: len(one)]
    theirs = places[len(one) :]
    sets = [np.frombuffer(r[8], dtype=np.uint64) for r in other]
    for i in np.flatnonzero(near.any(axis=1)):
        mine = np.frombuffer(one[i][8], dtype=np.uint64)
        waiting = np.flatnonzero(near[i] & (group[theirs] != group[own[i]]))
        for start in range(0, len(waiting), 64):
            part = waiting[start : start + 64]
            part = part[group[theirs[part]] != group[own[i]]]
            if not len(part):
                continue
            both = in_both(mine, [sets[j] for j in part])
            every = len(mine) + np.array([len(sets[j]) for j in part]) - both
            for j in part[both >= similarity * every - 1e-9]:
                old, new = group[theirs[j]], group[own[i]]
                if old != new:
                    group[group == old] = new
                    yield tuple(sorted((one[i][4], other[j][4])))


def links_between_groups(
    crowded: DataFrame, sets: DataFrame, groups: DataFrame, docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Confirmed links (a, b) that connect groups within crowded nodes.

    A first pass over tokens finds the members that are near another group. A
    second one compares their full sets, and returns a link only if its ends
    are not connected yet, fewer than there are groups in a block.
    """
    spark = sets.sparkSession
    key = ["node", "block", "part"]
    columns = "node long, block int, part int, side int, id long, size int, tokens binary, component long"

    def meet(rows: Iterator[tuple]) -> Iterable[tuple]:
        for _, one, other in _sides(rows):
            near = _near(one, other, similarity)
            yield from (one[i] for i in np.flatnonzero(near.any(axis=1)))
            yield from (other[j] for j in np.flatnonzero(near.any(axis=0)))

    def join(rows: Iterator[tuple]) -> Iterable[tuple]:
        for _, one, other in _sides(rows):
            yield from joining_links(one, other, similarity)

    def ordered(members: DataFrame) -> DataFrame:
        return members.repartition(*key).sortWithinPartitions(*key, "side")

    members = map_rows(ordered(crowded_blocks(crowded, sets, groups)), columns, meet)
    members = stage_table(spark, members, "near-other-groups")
    full = shingle_sets(members.select(F.col("id").alias("doc_id")), docs, shingle_words)
    members = ordered(members.join(full, "id").select(*members.columns, "shingles"))
    return stage_table(spark, map_rows(members, "a long, b long", join), "joining-links")


def shingle_sets(ids: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Full shingle sets of the documents among ``ids`` (doc_id): id, shingles."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            yield doc_id, shingle_set(text, shingle_words).tobytes()

    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    ids = stage_table(docs.sparkSession, ids.distinct(), "wanted-ids")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id")
    return stage_table(docs.sparkSession, map_rows(texts, "id long, shingles binary", run), "full-sets")


def confirm_links(links: DataFrame, docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The links (a, b) whose full shingle sets are similar enough."""
    ids = links.select(F.col("a").alias("doc_id")).union(links.select("b"))
    sets = shingle_sets(ids, docs, shingle_words)

    def check(rows: Iterator[tuple]) -> Iterable[tuple]:
        for a, b, one, other in rows:
            x, y = (np.frombuffer(s, dtype=np.uint64) for s in (one, other))
            both = int(in_both(x, [y])[0])
            if both >= similarity * (len(x) + len(y) - both) - 1e-9:
                yield a, b

    pairs = (
        links.select("a", "b")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
    )
    found = map_rows(pairs.select("a", "b", "one", "other"), "a long, b long", check)
    return stage_table(links.sparkSession, found, "confirmed")


def link_groups(
    links: DataFrame, crowded: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Groups of ids that confirmed links connect: id, component.

    The best links of each document are confirmed first. Most others then lie
    inside a group and need no check; those between groups are all checked,
    and so is every near pair between groups within crowded nodes.
    """
    spark = links.sparkSession
    links = stage_table(spark, links, "candidates")
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), "a", "b", "shared")
    best = Window.partitionBy("id").orderBy(F.desc("shared"), "a", "b")
    first = ends.withColumn("place", F.row_number().over(best)).where(F.col("place") <= FIRST_LINKS)
    first = stage_table(spark, first.select("a", "b").distinct(), "first-links")
    sure = confirm_links(first, docs, shingle_words, similarity)
    groups = connected_components(sure)
    rest = links.select("a", "b").join(first, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        own = groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_group"))
        rest = rest.join(own, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
    rest = stage_table(spark, rest.where("a_group <> b_group").select("a", "b"), "links-between")
    sure = sure.union(confirm_links(rest, docs, shingle_words, similarity))
    groups = stage_table(spark, connected_components(sure), "groups")
    joining = links_between_groups(crowded, sets, groups, docs, shingle_words, similarity)
    return groups if joining.isEmpty() else connected_components(sure.union(joining))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity from ``similarity`` on.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (whether it is the document itself). Words are split at
    white space, A-Z in lower case. Null and empty texts have no shingles and
    stand alone; rows without a doc_id stand alone too. Rows that repeat a
    doc_id are each returned; other columns are left out.
    """
    spark = docs.sparkSession
    sketches = stage_table(spark, sketch(docs, shingle_words), "sketches")
    usable = sketches.where("doc_id is not null and set_key is not null")
    sets = usable.groupBy("set_key").agg(
        F.min("doc_id").alias("id"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("size"),
        F.first("tokens").alias("tokens"),
    )
    sets = stage_table(spark, sets, "distinct-sets")
    compared = sets.select("id", "size", "tokens")
    links, crowded = candidate_links(compared, similarity)
    groups = link_groups(links, crowded, compared, docs, shingle_words, similarity)
    # Only sets with copies or links need a partner to learn their group.
    known = (
        sets.join(groups, "id", "left")
        .where((F.col("copies") > 1) | F.col("component").isNotNull())
        .select("set_key", F.coalesce("component", "id").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.drop("tokens")
        .join(known, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
