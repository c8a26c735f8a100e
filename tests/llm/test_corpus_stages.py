"""The corpus pipeline: what each stage keeps, on the smallest data folder."""

from __future__ import annotations

import pytest

import corpus_pipeline
from conftest import data_dir
from tidejoin.llm import near_duplicates, tables
from tidejoin.session import scratch_root


@pytest.fixture(scope="module")
def written(spark):
    """The documents, and what each stage makes of those before it."""
    folder, root = data_dir("sf0.001"), scratch_root(spark, "stages")
    out = {"documents": tables.documents(spark, folder)}
    docs = out["documents"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = out[name] = spark.read.parquet(f"{root}/{name}")
    return out


def ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_stages_keep_columns_and_only_take_documents_out(written):
    tables_ = list(written.values())
    for before, after in zip(tables_[:-1], tables_[1:-1]):
        assert after.columns == before.columns and ids(after) <= ids(before)
    assert ids(tables_[-1]) == ids(tables_[-2]) != set()


def test_toxic_documents_go_and_others_stay(spark):
    folder = data_dir("sf0.01")  # the smallest folder has too few toxic documents to learn from
    docs = tables.documents(spark, folder)
    toxic = {r["doc_id"] for r in tables.labels(spark, folder).where("toxic = 1").collect()}
    gone = ids(docs) - ids(corpus_pipeline.drop_toxic(spark, docs, folder))
    assert len(gone & toxic) >= len(toxic) / 2 and len(gone - toxic) <= docs.count() / 50


def test_one_document_of_each_group_stays(written):
    groups = near_duplicates.with_components(written["near duplicates"], likeness=corpus_pipeline.LIKENESS, with_digest=True)
    assert groups.where(~near_duplicates.is_first()).count() == 0


def test_cut_texts_have_their_new_length(written):
    cut, before = [{r["doc_id"]: r for r in written[name].collect()} for name in ("repeated strings", "near duplicates")]
    assert cut.keys() == before.keys()
    for key, row in cut.items():
        assert len(row["text"] or "") <= len(before[key]["text"] or "") and (row["text"] is None or row["n_chars"] == len(row["text"]))
