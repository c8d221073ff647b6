"""A manifest that proves which rows a dataset holds: a hash tree with a proof for every row.

Each row is hashed to a leaf. The leaves of one part of the dataset (one source, say), in the
order of their ids, form a tree: every three consecutive nodes are hashed to one, until one is
left. The parts' roots form the dataset's tree in the same way. A row's proof holds the digests
beside its path to the root; with them, anyone can recompute the root from the row alone and see
whether it was changed.

Proofs are made by pointer jumping. At first each node knows the digests beside it, which lead to
its parent. Each self-join then appends what the ancestor at the end of a node's segment knows, so
segments double in length, and a tree over ten billion rows takes five joins. Only nodes at the
distances still needed take part, and those above the leaves are ever fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisieve.session import broadcast_if_small, default_parallelism, stage

FANOUT = 3
DIGEST_BYTES = 32
NODE = ["tree", "level", "at"]


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the value's length in bytes, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str], out: str) -> DataFrame:
    """Number written rows from 0 in ``order``, all tasks at once: each numbers a range of them, and
    a table with one row per range tells how many rows lie before it."""
    ranges = default_parallelism(rows.sparkSession)
    # The number holds the range in its upper bits and the place within the range in its lower 33.
    sorted_rows = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    written = stage(sorted_rows, "numbered-rows").withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = written.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return written.join(broadcast_if_small(bases, ranges), "_range").withColumn(out, F.col("_base") + place).drop("_range", "_place", "_base")


def _whole_part(number: Column, divisor: Column) -> Column:
    return ((number - number % divisor) / divisor).cast("long")


def _next_size(size: Column) -> Column:
    return _whole_part(size + (FANOUT - 1), F.lit(FANOUT))


def _hash_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Build the trees over ``leaves`` (tree, size, at, digest), all trees level by level together.

    Returns the digests beside each node (``NODE``, ``beside``; roots have no row), the root of
    each tree (tree, root), and the number of levels below the highest root.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    level, nodes, beside, roots = 0, leaves, [], []
    while largest > 1:
        roots.append(nodes.where("size = 1"))
        runs = nodes.where("size > 1").groupBy("tree", "size", _whole_part(F.col("at"), F.lit(FANOUT)).alias("parent")).agg(
            F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("run")
        )
        runs = stage(runs, "tree-level")
        others = F.filter("run", lambda node: node["at"] != F.col("node.at"))
        beside.append(
            runs.select("tree", "run", F.explode("run").alias("node")).select(
                "tree", F.lit(level).alias("level"), "node.at", F.unhex(F.array_join(F.transform(others, lambda n: n["digest"]), "")).alias("beside")
            )
        )
        nodes = runs.select("tree", _next_size(F.col("size")).alias("size"), F.col("parent").alias("at"), F.sha2(F.array_join("run.digest", ""), 256).alias("digest"))
        level, largest = level + 1, -(-largest // FANOUT)
    roots.append(nodes)
    none = leaves.where("false").select("tree", F.lit(0).alias("level"), "at", F.lit(b"").alias("beside"))
    return _union([none, *beside]), _union(roots).select("tree", F.col("digest").alias("root")), level


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def _proofs(beside: DataFrame, levels: int) -> DataFrame:
    """From the digests beside each node to those beside each leaf's whole path: tree, at, proof."""
    segments, distance = beside, 1
    while distance < levels:
        segments = stage(segments, "proof-segments")
        lower = segments.where(F.col("level") % (2 * distance) == 0)
        upper = segments.where(F.col("level") % (2 * distance) == distance).select(
            "tree", (F.col("level") - distance).alias("level"), F.col("at").alias("_ancestor"), F.col("beside").alias("_further")
        )
        met = lower.withColumn("_ancestor", _whole_part(F.col("at"), F.lit(FANOUT**distance))).join(upper, ["tree", "level", "_ancestor"], "left")
        segments = met.select(*NODE, F.concat("beside", F.coalesce("_further", F.lit(b""))).alias("beside"))
        distance *= 2
    return segments.where("level = 0").select("tree", "at", F.col("beside").alias("proof"))


def manifest(docs: DataFrame, values: list[str], part_column: str = "source", id_column: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Hash every row of ``docs`` into one root and give each its proof.

    A leaf is the ``row_digest`` of the columns ``values``. Parts are the values of
    ``part_column``, null first, and lie in the order of their bytes; their rows ascend by
    ``id_column``, null first, rows with one id by their leaf. Repeated rows have a leaf each. The
    root of a part with a single row is its leaf. An empty table gives no rows.

    Returns the columns ``keep`` (the id, unless given), ``leaf``, ``subroot`` (of the part) and
    ``root`` as hexadecimal text, ``proof`` (the digests beside the row's path from leaf to root,
    32 bytes each, each level from left to right) and ``path``, the row's place, which
    ``root_from_proof`` needs.
    """
    rows = stage(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in keep or [id_column]]).alias("row"), F.col(part_column).alias("part"),
            F.col(id_column).alias("id"), row_digest(*[F.col(f"`{c}`") for c in values]).alias("digest"),
        ), "leaf-digests",
    )
    placed = _numbered(rows, ["part", "id", "digest"], "place")
    parts = stage(placed.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("size")), "manifest-parts")
    parts = stage(_numbered(parts, ["first"], "tree").withColumnRenamed("part", "_part"), "manifest-parts")
    n_parts = parts.count()
    leaves = placed.join(broadcast_if_small(parts, n_parts), F.col("part").eqNullSafe(F.col("_part"))).select(
        "row", "tree", "size", (F.col("place") - F.col("first")).alias("at"), "digest"
    )
    leaves = stage(leaves, "manifest-leaves")

    beside, subroots, levels = _hash_trees(leaves.drop("row"))
    subroots = stage(subroots, "manifest-subroots")
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(n_parts).cast("long").alias("size"), F.col("tree").alias("at"), F.col("root").alias("digest"))
    top_beside, top_root, top_levels = _hash_trees(top)
    of_part = (
        subroots.select("tree", F.col("root").alias("subroot"), F.lit(0).cast("long").alias("top"))
        .join(top_root.select(F.col("tree").alias("top"), "root"), "top")
        .join(_proofs(top_beside, top_levels).select(F.col("at").alias("tree"), F.col("proof").alias("top_proof")), "tree", "left")
    )
    of_part = stage(of_part, "manifest-subroots")
    # Trees of one row have no digests beside it.
    proven = leaves.join(_proofs(beside, levels), ["tree", "at"], "left").join(broadcast_if_small(of_part, n_parts), "tree")
    nothing = F.lit(b"")
    return proven.select(
        "row.*", F.col("digest").alias("leaf"), "subroot", "root",
        F.concat(F.coalesce("proof", nothing), F.coalesce("top_proof", nothing)).alias("proof"),
        F.struct("at", "size", F.col("tree").alias("part"), F.lit(n_parts).cast("long").alias("parts")).alias("path"),
    )


def _folded(start: Column, at: Column, size: Column, proof: Column) -> Column:
    """Hash from a node, with ``used`` bytes of the proof behind it, up to the root of its tree."""
    widths = F.filter(F.array(*[F.lit(FANOUT**level) for level in range(39)]), lambda width: width < size)

    def step(node: Column, width: Column) -> Column:
        mine = _whole_part(at, width)
        place = mine % FANOUT
        run = F.least(F.lit(FANOUT), _whole_part(size + width - 1, width) - (mine - place))
        left, right = (place * DIGEST_BYTES).cast("int"), ((run - 1 - place) * DIGEST_BYTES).cast("int")
        before, after = F.substr(proof, node["used"] + 1, left), F.substr(proof, node["used"] + left + 1, right)
        joined = F.concat(F.lower(F.hex(before)), node["digest"], F.lower(F.hex(after)))
        return F.struct(F.sha2(joined, 256).alias("digest"), (node["used"] + left + right).alias("used"))

    return F.aggregate(widths, start, step)


def root_from_proof(leaf: Column, proof: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof; another one than the manifest's if either was changed."""
    start = F.struct(leaf.alias("digest"), F.lit(0).alias("used"))
    return _folded(_folded(start, path["at"], path["size"], proof), path["part"], path["parts"], proof)["digest"]
