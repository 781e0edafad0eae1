"""A Merkle manifest of a table: a digest for every row, source and the whole, and proofs to check rows by.

The rows of each source are the leaves of a tree.  A node covers an interval
of leaf ranks, ``lo`` up to but not including ``hi``, and every level of a
tree has intervals of one width.  So a node finds its parent by the bucket
that its interval falls into, and its siblings are what is left of the
parent's interval without its own.  The roots of the sources are the leaves
of one more tree, whose root stands for the table.

No key of a join or group has more than 16 rows below it, however many rows
one source holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import ranked, staged
from tidemark.sources.tables import read_table

#: The number of consecutive nodes under one parent.
FAN = 16
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each written as its number of UTF-8 bytes, a colon and its text, or as a hyphen if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _joined(nodes: Column) -> Column:
    """The digests of an array of nodes, one after the other."""
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _levels(leaves: DataFrame, carried: Sequence[str], label: str) -> list[DataFrame]:
    """The nodes above ``leaves`` (tree, size, lo, hi, digest), one table per level, each with its ``kids``.

    A tree of one leaf has that leaf's digest as its root.
    """
    tallest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below, width = [], leaves, 1
    while not levels or tallest > width:
        width *= FAN
        kids = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", *([] if levels else carried))))
        level = (below.filter(F.lit(not levels) | (F.col("size") > width // FAN))
                 .groupBy("tree", "size", F.expr(f"lo div {width}").alias("bucket")).agg(kids.alias("kids"))
                 .withColumn("lo", F.col("kids")[0]["lo"]).withColumn("hi", F.array_max("kids")["hi"])
                 .withColumn("digest", F.when(F.col("size") == 1, F.col("kids")[0]["digest"])
                             .otherwise(F.sha2(_joined(F.col("kids")), 256))))
        below = staged(level, f"{label}_level")
        levels.append(below)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree: tree, digest."""
    found = [level.filter((F.col("size") <= FAN ** n) & (F.col("size") > (FAN ** (n - 1) if n > 1 else 0)))
             .select("tree", "digest") for n, level in enumerate(levels, 1)]
    roots = found[0]
    for more in found[1:]:
        roots = roots.union(more)
    return roots


def _step(kids: str, lo: str, hi: str) -> Column:
    """A node's siblings on either side: its parent's interval without its own."""
    return F.struct(_joined(F.filter(kids, lambda kid: kid["hi"] <= F.col(lo))).alias("left"),
                    _joined(F.filter(kids, lambda kid: kid["lo"] >= F.col(hi))).alias("right"))


def _with_paths(levels: list[DataFrame], tops: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Every leaf with the ``steps`` from it to the top; ``tops`` has the steps above each tree's root, and more."""
    beyond = [c for c in tops.columns if c not in ("tree", "steps")]
    placed = None
    for n in range(len(levels), 0, -1):
        level = levels[n - 1]
        found = (level.filter(F.col("size") <= FAN ** n).join(tops, "tree")
                 .select("tree", "size", "lo", "hi", "kids", "steps", *beyond))
        if placed is not None:
            above = placed.select("tree", F.expr(f"lo div {FAN ** (n + 1)}").alias("bucket"), F.col("lo").alias("from"),
                                  F.col("hi").alias("to"), F.col("kids").alias("row"), "steps", *beyond)
            inner = (level.filter(F.col("size") > FAN ** n)
                     .withColumn("bucket", F.expr(f"lo div {FAN ** (n + 1)}")).join(above, ["tree", "bucket"])
                     .filter("`from` <= lo AND hi <= `to`")
                     .withColumn("steps", F.concat(F.array(_step("row", "lo", "hi")), "steps")))
            found = found.union(inner.select(*found.columns))
        placed = found
    leaves = placed.select("*", F.explode("kids").alias("kid")).select(
        "size", "kids", "steps", *beyond, F.col("kid.lo").alias("from"), F.col("kid.hi").alias("to"),
        F.col("kid.digest").alias("leaf"), *[f"kid.{c}" for c in carried])
    own = F.array(_step("kids", "from", "to"))
    return leaves.select("leaf", *carried, *beyond,
                       F.when(F.col("size") > 1, F.concat(own, "steps")).otherwise(F.col("steps")).alias("steps"))


def manifest(leaves: DataFrame, source: str, order: str, digest: str) -> DataFrame:
    """Build the trees over ``leaves``: its columns, and ``subroot``, ``root`` and ``steps``.

    ``leaves`` has one row per record with its ``digest``; records of a
    ``source`` ascend by ``order`` and equal ones by digest.  Sources ascend
    by their bytes, after a null one.  ``steps`` lists, from the record up to
    the root, the digests of the siblings on the ``left`` and ``right``.
    Repeated rows are leaves of their own.  An empty table has no rows here
    and no root.
    """
    names = [c for c in leaves.columns if c != digest]
    numbers = {c: f"c{n}" for n, c in enumerate(names)}  # out of the way of the columns made here
    rows = staged(leaves.select(F.col(digest).alias("digest"), *[F.col(c).alias(new) for c, new in numbers.items()],
                                F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree")), "merkle_leaves")
    sizes = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    ordered = (ranked(rows, "tree", [numbers[order], "digest"], "merkle_order").join(sizes, "tree")
               .withColumn("lo", F.col("number")).withColumn("hi", F.col("number") + 1))
    carried = list(numbers.values())
    levels = _levels(ordered, carried, "merkle")

    roots = ranked(staged(_roots(levels).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name")),
                          "merkle_roots"), "tree", ["name"], "merkle_sources")
    tops = _levels(roots.withColumn("size", F.lit(roots.count())).withColumn("lo", F.col("number"))
                   .withColumn("hi", F.col("number") + 1), ["name"], "merkle_top")
    root = _roots(tops).select("tree", F.col("digest").alias("root"),
                               F.expr("cast(array() as array<struct<left string, right string>>)").alias("steps"))
    subroots = (_with_paths(tops, root, ["name"])
                .select(F.col("name").alias("tree"), F.col("leaf").alias("subroot"), "root", "steps"))
    return _with_paths(levels, subroots, carried).select(
        *[F.col(new).alias(c) for c, new in numbers.items()], F.col("leaf").alias(digest), "subroot", "root", "steps")


def folded(leaf: Column | str, steps: Column | str = "steps") -> Column:
    """The root that a leaf's digest and its siblings lead to; it is the stored one only if the record is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(steps: str = "steps") -> Column:
    """SHA-256 of all siblings from a record up to the root, each level from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents of ``folder``, checked against a copy in which some were altered.

    The altered copy has the capitals A to Z of every fifth text, picked by a
    hash of its id, in lower case.  ``verified`` says whether a document of the
    copy still leads to the root; one without capitals does.
    """
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    leaf = row_digest(*map(F.col, columns), F.col("text"))
    seen = row_digest(*map(F.col, columns), F.translate("text", CAPITALS, SMALL))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(altered, seen).alias("seen"))
    return (manifest(leaves, "source", "doc_id", "leaf")
            .withColumn("folded_root", folded(F.coalesce("seen", "leaf")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
