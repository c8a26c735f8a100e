"""From raw documents to training pieces, in five stages.

Each stage reads what the one before it wrote, so a failed run can be looked at, and a lost
executor repeats only its own stage. ``run(spark, data_dir)`` returns the last stage's table:
a piece sequence for each document that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.llm import mixing, near_duplicates, pieces, repeated_strings, tables, toxicity
from tidejoin.session import scratch_root

SMALL_TABLE = 500_000  # ids up to this number are sent to every executor
LIKENESS = 80  # documents that share this percentage of their shingles are near duplicates


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn from the labelled documents, and drop those that score as toxic."""
    tables.documents(spark, data_dir)
    model = toxicity.train(docs, tables.labels(spark, data_dir))
    return toxicity.with_scores(docs, model).filter("score < 0.5").select("record.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    gone = (near_duplicates.with_components(docs, likeness=LIKENESS, with_digest=True)
            .filter(~near_duplicates.is_first()).select("doc_id", "digest").distinct().checkpoint())
    # An id may have several texts, of which only one is a copy.
    same = (docs["doc_id"] == gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["digest"])
    return docs.join(F.broadcast(gone) if gone.count() <= SMALL_TABLE else gone, same, "left_anti")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long strings that still occur more than once; every document stays."""
    cut = repeated_strings.without_repeats(docs, as_text=True)
    new = {"text": F.when(F.col("record.text").isNotNull(), F.col("kept")),
           "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[new.get(c, F.col(f"record.{c}")).alias(c) for c in docs.columns])


def draw_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target weights."""
    return mixing.sample_mixture(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut each text into vocabulary pieces."""
    return pieces.encode(docs, pieces.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("mixture", draw_mixture),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = tables.documents(spark, data_dir)
    root = scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
