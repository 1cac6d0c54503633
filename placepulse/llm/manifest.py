"""Merkle manifest of a document table: one root digest, and a proof for every row.

Each row becomes a leaf digest. The leaves of a language, in order of doc_id,
are paired level by level up to a sub-root; the sub-roots, in order of their
language, are paired up to the root. A changed, missing or added row changes
the root, and a row can be checked against the root with its proof alone.

A tree needs the place of every leaf. Instead of sorting the rows, the ids of
each language are merged into bitmaps of 64 ids each, and counts of the ids
before each bitmap form a directory. A row's place is then the count before
its bitmap plus the bits below its own. Leaves are put into slot arrays by
place, and each task folds whole arrays, ten levels of the tree at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placepulse.llm.batches import map_rows
from placepulse.sources.sinks import stage_table

# A slot array holds the nodes below one node this many levels up.
LEVELS = 10
SLOTS = 1 << LEVELS
# Ids a step of the directory is wide, in bits; four steps and the bitmap's 6
# bits cover all 64.
STEP = 15
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def joined_fields(columns: Iterable[Column]) -> Column:
    """Values with their UTF-8 lengths, so that no two rows give the same bytes; nulls are a dash."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.concat(*parts)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a row's fields, with some of them replaced."""
    return F.sha2(joined_fields(changed.get(name, F.col(name)) for name in FIELDS).cast("binary"), 256)


def directory(ids: DataFrame) -> DataFrame:
    """Bitmaps of the ids of each group, with the number of rows before each.

    ``ids`` has grp and id. Returns grp, word (id without its last 6 bits),
    bits, rows and before. Counts are summed up in steps of 15 bits, so that no
    window holds more than 32,768 rows however many ids there are.
    """
    words = stage_table(
        ids.sparkSession,
        ids.groupBy("grp", F.shiftright("id", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("bits"), F.count("*").alias("rows")
        ),
        "id-bitmaps",
    )
    places = words.withColumn("before", F.lit(0).cast("long"))
    for step in range(4):
        key, parent = F.shiftright("word", STEP * step), F.shiftright("word", STEP * (step + 1))
        # The last step spans the whole group.
        parent = parent if step < 3 else F.lit(0)
        counts = words.groupBy(F.col("grp").alias("g"), key.alias("key"), parent.alias("parent")).agg(F.sum("rows").alias("own"))
        earlier = Window.partitionBy("g", "parent").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.select("g", "key", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("more"))
        places = (
            places.join(counts, F.col("grp").eqNullSafe(F.col("g")) & (key == F.col("key")))
            .withColumn("before", F.col("before") + F.col("more"))
            .drop("g", "key", "more")
        )
    return stage_table(ids.sparkSession, places, "id-directory")


def ranked(rows: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with their ``place`` in the group, and those that share an id, with the count ``before`` it.

    ``rows`` has grp and id, ``words`` is their directory.
    """
    own = words.select(F.col("grp").alias("g"), "word", "bits", "rows", "before")
    found = rows.join(own, F.col("grp").eqNullSafe(F.col("g")) & (F.shiftright("id", 6) == F.col("word")))
    lower = F.bit_count(F.expr("bits & ~shiftleft(-1L, int(id & 63))"))
    alone = F.col("rows") == F.bit_count("bits")
    rest = ["g", "word", "bits", "rows"]
    return (
        found.where(alone).withColumn("place", F.col("before") + lower).drop("before", *rest),
        found.where(~alone).drop(*rest),
    )


def place_copies(rows: DataFrame) -> DataFrame:
    """Places of rows in bitmaps with repeated ids, by id, then leaf.

    Equal rows are counted first, and sums are taken per id and first digits
    of the leaf, so that neither many copies nor many rows with one id meet in
    one window.
    """
    spark = rows.sparkSession
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    distinct = stage_table(spark, distinct.withColumn("part", F.substring("leaf", 1, 3)), "repeated-ids")
    word = F.shiftright("id", 6)
    parts = distinct.groupBy("grp", word.alias("word"), "id", "part").agg(F.sum("copies").alias("own"))
    earlier = Window.partitionBy("grp", "word").orderBy("id", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("grp").alias("g"), F.col("id").alias("i"), F.col("part").alias("p"),
        F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("parts_before"),
    )
    within = Window.partitionBy("grp", "id", "part").orderBy("leaf").rowsBetween(Window.unboundedPreceding, -1)
    placed = distinct.join(
        parts, F.col("grp").eqNullSafe(F.col("g")) & (F.col("id") == F.col("i")) & (F.col("part") == F.col("p"))
    ).withColumn("first", F.col("before") + F.col("parts_before") + F.coalesce(F.sum("copies").over(within), F.lit(0)))
    # Two steps, so that no single row turns into millions in one task.
    many = F.explode(F.expr(f"sequence(0L, copies - 1, {SLOTS}L)"))
    spread = placed.withColumn("chunk", many).repartition("first", "chunk")
    one = F.explode(F.expr(f"sequence(chunk, least(chunk + {SLOTS}L, copies) - 1)"))
    return spread.withColumn("copy", one).withColumn("place", F.col("first") + F.col("copy")).select(
        *[c for c in rows.columns if c != "before"], "place"
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Step(NamedTuple):
    """One level of a proof: the digests left and right of a node below their parent."""

    left: str
    right: str


def levels_below(count: int) -> int:
    """Levels that one slot array folds in a tree level of ``count`` nodes."""
    return LEVELS if count > SLOTS else max(count - 1, 0).bit_length()


def fold(nodes: list[str], levels: int) -> list[list[str]]:
    """All levels from the given nodes up; a node without a neighbour is hashed alone."""
    tree = [nodes]
    for _ in range(levels):
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        tree.append(nodes)
    return tree


def path_up(tree: list[list[str]], place: int) -> list[Step]:
    """The neighbours of a node on every level."""
    path = []
    for nodes in tree[:-1]:
        if place % 2:
            path.append(Step(nodes[place - 1], ""))
        else:
            path.append(Step("", nodes[place + 1] if place + 1 < len(nodes) else ""))
        place //= 2
    return path


def packed(path: list[Step]) -> str:
    return ",".join(f"{left}.{right}" for left, right in path)


def unpacked(path: str) -> list[Step]:
    return [Step(*step.split(".")) for step in path.split(",")] if path else []


def folded(leaf: str, path: list[Step]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in path:
        leaf = digest(left + leaf + right)
    return leaf


def slot_arrays(nodes: DataFrame, *payload: str) -> DataFrame:
    """Nodes (grp, place, count, node) in arrays: grp, block, count and slots."""
    slot = F.struct((F.col("place") % SLOTS).cast("int").alias("slot"), "node", *payload)
    return nodes.groupBy("grp", F.shiftright("place", LEVELS).alias("block"), "count").agg(F.collect_list(slot).alias("slots"))


def in_order(slots: list[dict]) -> list[dict]:
    """The slots of an array by number."""
    filled: list = [None] * len(slots)
    for slot in slots:
        filled[slot["slot"]] = slot
    return filled


def fold_arrays(arrays: DataFrame) -> DataFrame:
    """The node above each slot array: grp, place, count, node."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for grp, block, count, slots in rows:
            nodes = [slot["node"] for slot in in_order(slots)]
            yield grp, block, -(-count // SLOTS), fold(nodes, levels_below(count))[-1][0]

    grp = arrays.schema["grp"].dataType.simpleString()
    return map_rows(arrays.select("grp", "block", "count", "slots"), f"grp {grp}, place long, count long, node string", run)


def paths_down(arrays: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of the nodes in slot arrays, given those of the nodes above them: grp, place, path, top."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for grp, block, count, slots, path, top in rows:
            tree = fold([slot["node"] for slot in in_order(slots)], levels_below(count))
            for i in range(len(slots)):
                own = packed(path_up(tree, i))
                yield grp, block * SLOTS + i, ",".join(p for p in (own, path) if p), top

    grp = arrays.schema["grp"].dataType.simpleString()
    return map_rows(with_paths(arrays, above), f"grp {grp}, place long, path string, top string", run)


def with_paths(arrays: DataFrame, above: DataFrame) -> DataFrame:
    """Slot arrays with the proof of the node above each."""
    own = above.select(F.col("grp").alias("g"), F.col("place").alias("p"), "path", "top")
    met = F.col("grp").eqNullSafe(F.col("g")) & (F.col("block") == F.col("p"))
    return arrays.join(own, met).select("grp", "block", "count", "slots", "path", "top")


def tree_of(nodes: DataFrame, *payload: str) -> tuple[list[DataFrame], DataFrame]:
    """Slot arrays of every tenth level, the lowest with further columns, and the top node of each group."""
    spark = nodes.sparkSession
    stages: list[DataFrame] = []
    while True:
        arrays = slot_arrays(nodes, *(() if stages else payload))
        stages.append(stage_table(spark, arrays, "slot-arrays"))
        nodes = stage_table(spark, fold_arrays(stages[-1]), "nodes")
        if nodes.where("count > 1").isEmpty():
            return stages, nodes


def build_manifest(docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """Leaf, sub-root, root and proof of every document, and a check of each against the root.

    ``docs`` has doc_id (whole numbers), source, lang, n_chars and text.
    ``presented`` is the leaf digest that is checked, in place of the row's
    own: say, of a copy of the row received from elsewhere. Returns doc_id,
    lang, leaf, subroot, root, ``proof`` (the digests beside the path to the
    root), folded_root (what the presented leaf and the proof lead to) and
    verified (whether that is the root).

    Null fields are told apart from empty ones. Rows without a language form a
    tree of their own, the first one; rows without a doc_id come first in
    their tree. Rows that share a doc_id are ordered by leaf. An empty table
    gives no rows; other columns are left out.
    """
    spark = docs.sparkSession
    leaves = docs.select(
        F.col("lang").alias("grp"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest().alias("leaf"),
        (leaf_digest() if presented is None else presented).alias("presented"),
    )
    leaves = stage_table(spark, leaves, "leaves")
    # Rows without an id have a directory of their own, ahead of the others.
    given = leaves.where("doc_id is not null").withColumn("id", F.col("doc_id"))
    missing = leaves.where("doc_id is null").withColumn("id", F.lit(0).cast("long")).withColumn("before", F.lit(0).cast("long"))
    without = leaves.groupBy("grp").agg(F.count_if(F.col("doc_id").isNull()).alias("without"), F.count("*").alias("count"))
    without = stage_table(spark, without, "languages").withColumnRenamed("grp", "language")
    alone, shared = ranked(given, directory(given.select("grp", "id")))
    placed = alone.unionByName(place_copies(shared)).unionByName(place_copies(missing))
    nodes = placed.join(without, F.col("grp").eqNullSafe(F.col("language"))).select(
        "grp",
        (F.col("place") + F.when(F.col("doc_id").isNull(), 0).otherwise(F.col("without"))).alias("place"),
        "count", F.col("leaf").alias("node"), "doc_id", "presented",
    )
    stages, subroots = tree_of(nodes, "doc_id", "presented")

    # Languages are few: one window numbers them.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("grp").asc_nulls_first())
    every = Window.partitionBy(F.lit(0))
    languages = subroots.select(
        F.lit(0).alias("grp"), (F.row_number().over(order) - 1).cast("long").alias("place"),
        F.count("*").over(every).alias("count"), "node", F.col("grp").alias("language"),
    )
    languages = stage_table(spark, languages, "subroots")
    upper, roots = tree_of(languages)
    paths = roots.select("grp", "place", F.lit("").alias("path"), F.col("node").alias("top"))
    for arrays in reversed(upper):
        paths = stage_table(spark, paths_down(arrays, paths), "paths")
    own = paths.select("place", "path", "top").join(languages.select("place", "language", "node"), "place")
    paths = own.select(
        F.col("language").alias("grp"), F.lit(0).cast("long").alias("place"), "path",
        F.concat_ws(".", "node", "top").alias("top"),
    )
    for arrays in reversed(stages[1:]):
        paths = stage_table(spark, paths_down(arrays, paths), "paths")

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for lang, _, count, slots, path, top in rows:
            slots, (subroot, root), above = in_order(slots), top.split("."), unpacked(path)
            tree = fold([slot["node"] for slot in slots], levels_below(count))
            for i, slot in enumerate(slots):
                proof = path_up(tree, i) + above
                reached = folded(slot["presented"], proof)
                beside = "".join(left + right for left, right in proof)
                yield slot["doc_id"], lang, slot["node"], subroot, root, beside, reached, reached == root

    columns = "doc_id long, lang string, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"
    return map_rows(with_paths(stages[0], paths), columns, run)
