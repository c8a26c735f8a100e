"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its 5-word shingles. Its signature is sorted in several orders (the
trees of the forest). Neighbours in an order that agree in a long enough prefix are
candidates; how long depends on how crowded that region of the tree is, so common passages
do not tie unrelated documents together. Candidates that hang together form a group, and
within a group full shingle sets decide which documents are linked. Documents from crowded
regions and large groups are also looked up by their rarest shingles, which finds every link
that is left among them.

Documents with equal sets are one document until the end. A null text, or one without a
word, has an empty set and is linked with nothing. Null ids never name a component.
Repeated rows keep their rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidejoin.llm.blocks import mix, small_batches, span_hasher, text_blocks, word_spans
from tidejoin.llm.components import components
from tidejoin.llm.tables import documents

SHINGLE = 5
LIKENESS = 85  # linked if 100 * intersection >= LIKENESS * union
TREES, DEPTH = 22, 4  # documents alike to 0.80 meet in some tree but for 1 pair in 100,000
GROUP = 4096  # documents that one task compares; larger groups are dealt out
PIVOTS = 64  # of a crowded part, documents that each of its shares sees
DEALS = 4  # times that a larger group is dealt out anew
COMMON = 1 << 20  # shingles whose numbers of documents are known to every executor
SMALL_TABLE = 500_000  # ids up to this number are sent to every executor
_FACTORS = np.random.default_rng(5).integers(1, 2**62, TREES * DEPTH, dtype=np.uint64) * 2 + 1


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for first, last, data, at in text_blocks(column, lower=True):
        start, end = word_spans(data)
        word, bounds = span_hasher(data)(start, end), np.searchsorted(start, at)
        for i in range(last - first):
            own = word[bounds[i]:bounds[i + 1]]
            n = max(len(own) - SHINGLE + 1, min(len(own), 1))
            found = np.full(n, len(own) if len(own) < SHINGLE else SHINGLE, np.uint64)
            for k in range(min(SHINGLE, len(own))):
                found = mix(found + own[k:k + n])
            found.sort()
            yield found[np.append(True, found[1:] != found[:-1])] if n else found


def set_digest(shingles: np.ndarray) -> int | None:
    """One number for a whole set; None for an empty one."""
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))]))[0].view(np.int64)) if len(shingles) else None


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the smallest value in the set."""
    parts = np.array_split(_FACTORS, min(len(_FACTORS), 1 + len(shingles) // 4096))  # long texts in less memory
    return np.concatenate([((shingles * f[:, None]).min(1) >> np.uint64(33)).astype(np.int32) for f in parts])


def signatures(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key, n_shingles, node, signature, digest``, the last one of the text; documents with equal sets share a node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, nodes, found = [], [], []
            for own in shingle_sets(batch.column(1)):
                sizes.append(len(own))
                nodes.append(set_digest(own))
                found.append(signature(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(found, pa.list_(pa.int32())), batch.column(2)],
                names=[key, "n_shingles", "node", "signature", "digest"])

    columns = df.select(key, text, F.xxhash64(text).alias("digest"))
    return columns.mapInArrow(run, f"`{key}` {columns.schema[0].dataType.simpleString()}, "
                              "n_shingles long, node long, signature array<int>, digest long")


def candidates(nodes: DataFrame) -> DataFrame:
    """Return ``a, b, crowded``: links between documents that are neighbours in some sorted signature order.

    Every document ``b`` of a crowded region is returned, with a null ``a`` if no neighbour is close enough.
    """
    turned = lambda t: F.concat(F.slice("signature", t * DEPTH + 1, TREES * DEPTH), F.slice("signature", 1, t * DEPTH))
    trees = F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), F.slice(turned(t), 1, DEPTH).alias("head"),
                                         F.slice(turned(t), DEPTH + 1, DEPTH).alias("rest")) for t in range(TREES)]))
    rows = nodes.select("node", trees.alias("at")).select(
        "node", F.xxhash64("at.tree", "at.head").alias("region"), F.col("at.rest").alias("rest"))
    region = Window.partitionBy("region")
    order = region.orderBy("rest", "node")
    # Beyond the first DEPTH values, a region of more than 64 documents asks for one more
    # common value, one of more than 512 for two, and so on.
    asked = F.greatest(F.lit(0), F.least(F.lit(DEPTH), F.ceil(F.log2(F.count("*").over(region) / 64) / 3)))
    before = F.lag("rest").over(order)
    joined = before.isNotNull() & (F.slice(before, F.lit(1), F.col("asked")) == F.slice("rest", F.lit(1), F.col("asked")))
    return (rows.withColumn("asked", asked.cast("int")).withColumn("joined", joined)
            .withColumn("first", F.last(F.when(~F.col("joined"), F.col("node")), True).over(order))
            .filter("joined or asked > 0").select(F.expr("if(joined, first, null)").alias("a"), F.col("node").alias("b"),
                                                  (F.col("asked") > 0).alias("crowded")).distinct())


def linked_sets(sets: list[np.ndarray], likeness: int = LIKENESS) -> np.ndarray:
    """For each set, the first set that it reaches over links. No link between any two is missed."""
    root = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    for start in range(len(sets)):
        if root[start] >= 0:
            continue
        root[start], queue = start, [start]
        while queue:
            # One document against all that nothing has reached yet and whose size allows a link.
            own = sets[queue.pop()]
            open_ = np.flatnonzero((root < 0) & (sizes * 100 >= likeness * len(own)) & (sizes * likeness <= 100 * len(own)))
            if not len(open_):
                continue
            every = np.concatenate([sets[i] for i in open_])
            place = np.minimum(np.searchsorted(own, every), len(own) - 1)
            begin = np.cumsum(sizes[open_]) - sizes[open_]
            both = np.add.reduceat((own[place] == every).astype(np.int64), begin)
            near = open_[100 * both >= likeness * (len(own) + sizes[open_] - both)]
            root[near] = start
            queue.extend(near.tolist())
    return root


def dealt_out(groups: DataFrame, nodes: DataFrame, limit: int = GROUP) -> DataFrame:
    """Return ``key, node, part`` for the nodes of each group; documents of a part are compared with each other.

    A group within ``limit`` is one part. A larger one is dealt out by a single signature
    value, several times by different ones. Parts that are still too large hold copies of one
    template; their shares have some documents in common, through which they link. Most links
    of a large group are found so, and ``rare_links`` finds the others.
    """
    members = groups.join(nodes.filter("key is not null"), "node")
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
    deals = F.array(*[F.struct(F.lit(d).alias("deal"), F.get("signature", F.lit(d * DEPTH)).alias("value"))
                      for d in range(DEALS)])
    whole = F.array(F.struct(F.lit(0).alias("deal"), F.lit(0).alias("value")))
    parts = (members.join(sizes, "root").select(
        "key", "node", "root", F.explode(F.when(F.col("n") <= limit, whole).otherwise(deals)).alias("at"))
        .select("key", "node", F.xxhash64("root", "at.deal", "at.value").alias("part")))
    counts = parts.groupBy("part").agg(F.count("*").alias("n")).filter("n > 1")
    shares = F.ceil(F.col("n") / limit).cast("int")
    share = (F.when(F.pmod(F.xxhash64("node"), F.col("n")) < PIVOTS, F.sequence(F.lit(0), shares - 1))
             .otherwise(F.array(F.pmod(F.xxhash64("node", "part"), shares).cast("int"))))
    return (parts.join(counts, "part").select("key", "node", "part", F.explode(share).alias("share"))
            .select("key", "node", F.xxhash64("part", "share").alias("part")))


def shingle_table(texts: DataFrame) -> DataFrame:
    """Return ``node, shingles`` for ``node, text``, without texts that are not the node's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(n, s.view(np.int64)) for n, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1)))
                     if set_digest(s) == n]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([s for _, s in found], pa.list_(pa.int64()))],
                                             names=["node", "shingles"])

    return texts.select("node", "text").mapInArrow(run, "node long, shingles array<long>").dropDuplicates(["node"])


def rare_links(sets: DataFrame, likeness: int = LIKENESS) -> DataFrame:
    """All links ``a, b`` between documents of different ``root`` in a table ``node, root, shingles``.

    With shingles in one fixed order, rarest first, the first one that two linked documents share
    has enough shingles after it in both for the link. So only pairs that share such an early
    shingle are compared, and none that is linked is left out.
    """
    common = (sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
              .filter("n > 1").orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow())
    known, times = common["shingle"].to_numpy(), common["n"].to_numpy()
    order = np.argsort(known)
    shared = sets.sparkSession.sparkContext.broadcast((known[order], times[order]))

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = shared.value
        for batch in small_batches(batches):
            lists = batch.column(2)
            size = lists.value_lengths().to_numpy()
            doc, own = np.repeat(np.arange(len(size)), size), lists.flatten().to_numpy()
            n = np.zeros(len(own), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                n = np.where(known[at] == own, times[at], 0)
            order = np.lexsort((own, n, doc))  # the documents stay in their places
            left = np.repeat(np.cumsum(size), size) - np.arange(len(own))
            # A shingle of one document alone links nothing; with a full table, others may be missing from it too.
            use = (100 * left >= likeness * size[doc]) & ((n[order] > 0) | (len(known) == COMMON))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[order][use]), batch.column(0).take(pa.array(doc[use])), batch.column(1).take(pa.array(doc[use])),
                 pa.array(left[use].astype(np.int32)), pa.array(size[doc][use].astype(np.int32))],
                names=["shingle", "node", "root", "remaining", "size"])

    rows = sets.select("node", "root", "shingles").mapInArrow(
        early, "shingle long, node long, root long, remaining int, size int").checkpoint()
    x, y = rows.alias("x"), rows.alias("y")
    pairs = x.join(y, F.expr(f"""x.shingle = y.shingle and x.node < y.node and x.root != y.root and
        {100 + likeness}L * least(x.remaining, y.remaining) >= {likeness}L * (x.size + y.size)""")).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .filter(100 * both >= likeness * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def with_components(df: DataFrame, key: str = "doc_id", text: str = "text", group: int = GROUP,
                    likeness: int = LIKENESS, with_digest: bool = False) -> DataFrame:
    """Return ``key, n_shingles, component_id``: the smallest key that a document reaches over links.

    Documents are linked if they share ``likeness`` percent of their shingles, 80 or more.
    ``with_digest`` adds ``digest``, the xxhash64 of the text, which tells rows of one key apart.
    """
    found = signatures(df, key, text).checkpoint()
    nodes = (found.filter("node is not null").groupBy("node")
             .agg(F.min(key).alias("key"), F.first("signature").alias("signature")))
    # One document stands for each node.
    near = candidates(nodes).checkpoint()
    groups = components(near.filter("a is not null").select("a", "b"))
    members = dealt_out(groups, nodes, group).checkpoint()
    few = members.count() <= SMALL_TABLE
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(members) if few else members, "key")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        # An id may also have other texts, or the same one again.
        sets = {n: s for n, s in zip(group["node"], shingle_sets(pa.array(group["text"], pa.string())))
                if set_digest(s) == n}
        node = np.array(list(sets), np.int64)
        return pd.DataFrame({"a": node, "b": node[linked_sets(list(sets.values()), likeness)]})

    links = texts.groupBy("part").applyInPandas(link, "a long, b long").filter("a != b")
    roots = components(links)
    large = groups.groupBy("root").agg(F.count("*").alias("n")).filter(F.col("n") > group)
    crowded = (near.filter("crowded").select(F.col("b").alias("node")).union(groups.join(large, "root").select("node"))
               .distinct().join(nodes.filter("key is not null").select("node", "key"), "node").checkpoint())
    among = crowded.count()
    if among:
        texts = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
            F.broadcast(crowded) if among <= SMALL_TABLE else crowded, "key")
        sets = shingle_table(texts).join(roots, "node", "left").select(
            "node", F.coalesce("root", "node").alias("root"), "shingles").checkpoint()
        more = rare_links(sets, likeness).checkpoint()
        if not more.isEmpty():
            roots = components(more.union(roots.filter("node != root").select("node", "root")))
    # Every document's own node names it, unless the node belongs to a component.
    names = roots.join(nodes.select("node", "key"), "node").groupBy("root").agg(F.min("key").alias("component_id"))
    named = (nodes.select("node", "key").join(roots, "node", "left").join(names, "root", "left")
             .select("node", F.coalesce("component_id", "key").alias("component_id")))
    return (found.select(key, "n_shingles", "node", "digest").join(named, "node", "left")
            .select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"),
                    *["digest"] * with_digest))


def is_first(key: str = "doc_id") -> Column:
    """Whether a document is the one of its component that stays; one without an id always does."""
    return F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates; the smallest id of each is kept."""
    return with_components(documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", is_first().alias("kept"))
