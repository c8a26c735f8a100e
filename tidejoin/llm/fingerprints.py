"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

Paragraphs are the lines of a text, sections are runs of paragraphs, and the root covers
all sections. Equal roots mean equal texts; where roots differ, comparing the levels
downwards finds the paragraphs that were edited. A section ends after a paragraph whose own
digest says so, so an inserted paragraph changes its own section and leaves the others.

Below the paragraphs, a bounded sample of phrase digests tells how much two texts share when
an edit touches every paragraph. Everything is built from SQL functions.

A null text counts as an empty one. Empty texts share one fingerprint. Repeated rows and null
ids keep their rows, and columns other than the id and the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidejoin.llm.tables import documents

SKETCH_SIZE = 64
PHRASE = r"[^\s]+(?:[ \t]+[^\s]+)?"  # two words of one paragraph, or its odd last word


def with_tree(df: DataFrame, text: str, tree: str) -> DataFrame:
    """Add column ``tree``: struct<root, sections, paragraphs, phrases> of column ``text``.

    root, sections and paragraphs are SHA-256 digests; phrases are the ``SKETCH_SIZE``
    smallest distinct phrase hashes.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    closes = lambda d: F.when(F.substring(d, 1, 1) < "2", "|").otherwise("")
    return (df
            .withColumn(tree, F.struct(
                F.transform(F.split(whole, "\n"), lambda p: F.sha2(p, 256)).alias("paragraphs"),
                F.slice(F.sort_array(F.array_distinct(F.transform(
                    F.regexp_extract_all(whole, F.lit(PHRASE), F.lit(0)), lambda p: F.hash(p)))),
                    1, SKETCH_SIZE).alias("phrases")))
            .withColumn(tree, F.struct(F.transform(F.filter(
                F.split(F.array_join(F.transform(f"{tree}.paragraphs", lambda d: F.concat(d, closes(d))), ""), r"\|"),
                lambda s: s != ""), lambda s: F.sha2(s, 256)).alias("sections"),
                f"{tree}.paragraphs", f"{tree}.phrases"))
            .withColumn(tree, F.struct(
                F.sha2(F.array_join(f"{tree}.sections", ""), 256).alias("root"),
                f"{tree}.sections", f"{tree}.paragraphs", f"{tree}.phrases")))


def fingerprint(tree: str) -> Column:
    """The root and the phrase sample as one string; equal exactly if the texts are."""
    return F.concat(F.col(f"{tree}.root"), F.lit("-"), F.array_join(F.transform(
        f"{tree}.phrases", lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated share of phrases that two trees have in common, 1 if their roots are equal."""
    both = F.slice(F.sort_array(F.array_union(f"{a}.phrases", f"{b}.phrases")), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect(F.array_intersect(f"{a}.phrases", f"{b}.phrases"), both))
    return (F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), 1.0)
            .when(F.size(both) == 0, 0.0).otherwise(shared / F.size(both)))


def edited_paragraphs(a: str, b: str) -> Column:
    """struct<first, last>: the range of paragraphs of ``b`` (from 1) that an edit of ``a`` touched.

    Null if the roots agree. ``last`` is ``first - 1`` where paragraphs were only taken out.
    """
    x, y = F.col(f"{a}.paragraphs"), F.col(f"{b}.paragraphs")
    same = lambda p, q: F.array_position(F.zip_with(p, q, lambda u, v: F.coalesce(u != v, F.lit(True))), True)
    head = same(x, y)
    tail = F.least(same(F.reverse(x), F.reverse(y)) - 1, F.least(F.size(x), F.size(y)) - head + 1)
    return F.when(F.col(f"{a}.root") != F.col(f"{b}.root"),
                  F.struct(head.cast("int").alias("first"), (F.size(y) - tail).cast("int").alias("last")))


def with_next(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row by descending ``key``; after the last comes the first.

    Rows are dealt into key ranges whose borders are keys of the table, and each border row
    also visits the range before its own, so no range needs to see another. Null keys
    come last.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    borders = df.approxQuantile(key, [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    # These are rounded numbers, so the greatest key of each range between them is taken as its border.
    below = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(borders))]), lambda b: b < F.col(key).cast("double"))) \
        if borders else F.lit(0)
    borders = sorted(r[1] for r in df.where(F.col(key).isNotNull()).groupBy(below.alias("range")).agg(F.max(key)).collect())
    if not borders:
        return df.withColumn(out, F.lead(value).over(Window.orderBy(key))) if df.isEmpty() else \
            df.withColumn(out, F.col(value))
    step = max(1, int(len(borders) ** 0.5))
    below = lambda keys: F.size(F.filter(keys, lambda b: b < F.col(key)))
    coarse = below(F.array(*[F.lit(b) for b in borders[step - 1::step]])) * step
    home = coarse + below(F.slice(F.array(*[F.lit(b) for b in borders]), coarse + 1, step))
    home = F.coalesce(F.when(F.col(key).isNotNull(), home), F.lit(0))
    at_border = F.array_contains(F.array(*[F.lit(b) for b in borders]), F.col(key))
    visits = F.when(at_border, F.array(F.struct(home.alias("part"), F.lit(0).alias("guest")),
                                       F.struct(((home + 1) % len(borders)).alias("part"), F.lit(1).alias("guest"))))
    rows = df.withColumn("__at", F.explode(F.coalesce(
        visits, F.array(F.struct(home.alias("part"), F.lit(0).alias("guest"))))))
    order = Window.partitionBy("__at.part").orderBy(F.col("__at.guest"), F.col(key).desc_nulls_last())
    return rows.withColumn(out, F.lead(value).over(order)).filter("__at.guest = 0").drop("__at")


def edit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints recognise a half-rewritten text.

    The second half of each document is replaced by the start of the next document (by
    descending id); the report compares the document's fingerprint with that of the edited
    text and that of the next document.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_tree(docs, "text", "tree").withColumn("both", F.struct("text", "tree.root", "tree.phrases"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    pairs = with_next(docs, "doc_id", "both", "next").withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half)))
    return with_tree(pairs, "edited", "edited_tree").select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("tree").alias("fingerprint"), fingerprint("edited_tree").alias("edited_fingerprint"),
        likeness("tree", "edited_tree").alias("near_edited"), likeness("tree", "next").alias("near_next"),
        edited_paragraphs("tree", "edited_tree").alias("edited_paragraphs"))
