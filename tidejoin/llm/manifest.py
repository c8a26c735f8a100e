"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows are the leaves of one tree for each value of a column, in key order; eight neighbours make a
node, level by level, until one is left. The roots of these trees are the leaves of the top tree,
whose root stands for the dataset. A row's proof lists the digests beside its way to the root, so
anyone can check the row against the root without the other rows.

Trees are worked through by time-forward processing. Node labels rise from children to parents. A
priority queue ordered by label hands each node the digests of its children; a sweep in
reversed order then hands each child its parent's part of the proof. Within a block of 512
neighbours the queue lives in memory. Between blocks it is external: Spark's shuffle brings
messages and the nodes they are for together. So no task holds more than a block, however large
one tree is, and the number of passes grows with the logarithm of the table.

Nulls in any column have their own spelling and null trees come first. Rows with equal keys stand
in the order of their digests. An empty table gives no rows. Very long texts are hashed whole.
Only digests travel; all input columns come back in a struct, so their names cannot clash.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidejoin.llm.tables import documents

FAN = 8
BLOCK = FAN ** 3  # neighbours that one task sweeps at a time


def spelled(*values: Column) -> Column:
    """The values one after another, each as its UTF-8 size, ``:`` and itself; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rise(digests: list[str], levels: int) -> tuple[str, list[tuple[tuple[int, int], list[str]]]]:
    """The root of a block, ``levels`` above its digests, and each node's children in order of labels."""
    queue = [((1, i // FAN), i, d) for i, d in enumerate(digests)] if levels else []
    done, top = [], digests[0]
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        done.append((label, children))
        top = digest("".join(children))
        if label[0] < levels:
            heappush(queue, ((label[0] + 1, label[1] // FAN), label[1], top))
    return top, done


def deliver(digests: list[str], levels: int, path: str) -> list[str]:
    """The path of each digest of a block whose root has ``path``.

    A path lists the levels upwards, separated by ``/``: the digests of a node's children,
    with ``*`` in the place of the one that the way comes from.
    """
    _, done = rise(digests, levels)
    waiting = {(levels, 0): path}
    for (level, index), children in reversed(done):
        above = waiting.pop((level, index))
        for i in range(len(children)):
            here = "".join([*children[:i], "*", *children[i + 1:]])
            waiting[level - 1, index * FAN + i] = f"{here}/{above}" if above else here
    return [waiting[0, i] for i in range(len(digests))]


def levels_above(total: int) -> int:
    """Levels that a block rises in a tree with ``total`` nodes beside each other."""
    levels = 0
    while total > 1 and FAN ** levels < min(total, BLOCK):
        levels += 1
    return levels


def ranked(df: DataFrame) -> DataFrame:
    """Number the rows of each ``tree`` by ``key``, then ``digest``: ``position`` from 0, and the tree's ``total``.

    Rows are sorted over all tasks; a table of one row for each task and tree then tells
    how many rows of a tree lie in earlier tasks. So a tree of any size is numbered in parallel.
    """
    rows = (df.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "digest")
            .withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).checkpoint())
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = (rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total")))
    return rows.join(parts, ["tree", "task"]).select(
        "tree", (F.col("row") + F.col("shift")).alias("position"), "total", "digest", "record")


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK).cast("long"))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the roots of their blocks, and so on to one root for each tree."""
    def sweep(part: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        total = part["total"][0].as_py()
        root, _ = rise(part["digest"].to_pylist(), levels_above(total))
        return pa.table({"tree": part["tree"][:1], "position": part["block"][:1],
                         "total": pa.array([-(-total // BLOCK)], pa.int64()), "digest": pa.array([root])})

    passes, largest = [nodes], BLOCK
    while largest > 1:
        below = in_blocks(passes[-1].select("tree", "position", "total", "digest"))
        passes.append(below.groupBy("tree", "block").applyInArrow(
            sweep, "tree string, position long, total long, digest string").checkpoint())
        largest = passes[-1].agg(F.max("total")).first()[0] or 0
    return passes


def descend(passes: list[DataFrame], messages: DataFrame) -> DataFrame:
    """Hand the ``path`` of each tree's root down to the first nodes of :func:`climb`.

    ``messages`` has ``tree, position, path, subroot`` for the roots; every node of a tree gets its subroot.
    Returns ``record, digest, path, subroot``.
    """
    def sweep(part: pa.Table, message: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        paths = deliver(part["digest"].to_pylist(), levels_above(part["total"][0].as_py()), message["path"][0].as_py())
        return (part.drop_columns(["total", "block"]).append_column("path", pa.array(paths, pa.string()))
                .append_column("subroot", pa.array([message["subroot"][0].as_py()] * len(part), pa.string())))

    for nodes in reversed(passes):
        fields = [f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema if f.name != "total"]
        above = messages.select("tree", F.col("position").alias("block"), "path", "subroot")
        messages = (in_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
                    .applyInArrow(sweep, ", ".join([*fields, "path string", "subroot string"])))
    return messages.select("record", "digest", "path", "subroot")


def with_proofs(df: DataFrame, leaf: Column, by: str = "lang", key: str = "doc_id") -> DataFrame:
    """Return ``record`` (the whole input row), ``leaf``, the ``path`` that proves it, the ``subroot`` of its
    tree, and the ``root`` of all.

    ``leaf`` is a digest of the row. Rows that agree in ``by`` share a tree.
    """
    nodes = df.select(F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("")).alias("tree"),
                      F.col(key).alias("key"), leaf.alias("digest"),
                      F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record"))
    trees = climb(ranked(nodes))
    roots = trees.pop()
    top = climb(ranked(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                                    F.struct("tree").alias("record"))))
    summit = top.pop()
    root = summit.first()
    subroots = descend(top, summit.select("tree", "position", F.lit("").alias("path"), F.lit("").alias("subroot")))
    messages = subroots.select("record.tree", F.lit(0).cast("long").alias("position"), "path",
                               F.col("digest").alias("subroot"))
    return descend(trees, messages).select("record", F.col("digest").alias("leaf"), "path", "subroot",
                                           F.lit(root and root["digest"]).cast("string").alias("root"))


def siblings(path: Column) -> Column:
    """All digests of a path, upwards and from left to right."""
    return F.translate(path, "*/", "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; it equals the dataset's root if the row is unchanged."""
    def each(leaves: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([fold(own, way) for own, way in zip(leaves, paths)], dtype=object)

    return F.pandas_udf(each, "string")(leaf, path)


def fold(leaf: str, path: str) -> str:
    for level in filter(None, path.split("/")):
        leaf = digest(level.replace("*", leaf))
    return leaf


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, checked against the dataset's root after a third of the ids had
    their texts changed to lower case."""
    docs = documents(spark, data_dir)
    row = lambda text: F.sha2(spelled(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text), 256)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row(lower))
    rows = docs.select("doc_id", "lang", row(F.col("text")).alias("leaf"), changed.alias("changed"))
    found = with_proofs(rows, F.col("leaf")).withColumn(
        "folded_root", folded(F.coalesce("record.changed", "leaf"), F.col("path")))
    return found.select("record.doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
