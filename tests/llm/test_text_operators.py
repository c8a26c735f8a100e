"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from tidejoin.llm import (fingerprints, language, mixing, near_duplicates, perplexity, pieces,
                          repeated_strings, sharding, toxicity)
from tidejoin.session import share_library

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnlmd") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty and long texts, copies, near copies, repeated ids and a clashing column."""
    base, shared = prose(1, 300), prose(2, 60)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), base.upper(), None, "", "   \n ", "one two", "one two", "é" * 300,
             prose(3, 40) + "\n" + shared + "\n" + prose(4, 40), prose(5, 40) + "\n" + shared + " ",
             "ab " * 400, prose(6, 6000), "▁ odd \x00 text 😀\r\n", prose(7, 80)]
    out = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], None, 0.5) for i, t in enumerate(texts)]
    return [*out, out[15], (None, prose(8, 80), "en", "a", 1, None), (7, prose(9, 80), "en", "a", 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    share_library(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark, docs):
    return spark.createDataFrame([], SCHEMA)


def test_places_of_common_anchors_are_all_found_in_shares(spark):
    every = spark.range(1000).selectExpr("id version", "if(id < 900, 7, id) anchor")
    again = every.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    found = repeated_strings.in_shares(every, again, share=100)
    assert sorted(r["version"] for r in found.collect()) == list(range(900))
    assert found.select("share").distinct().count() == 9


@pytest.mark.parametrize("group", [repeated_strings.GROUP, 1, 2])
def test_repeated_strings_equal_brute_force(docs, rows, none, group):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[p:p + 200] for _, t in texts for p in range(len(t) - 199))
    want = Counter()
    for key, t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            if seen[t[p:p + 200]] > 1:
                gone[p:p + 200] = True
        want[key, bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    got = Counter((r["record"]["doc_id"], bytes(r["kept"])) for r in repeated_strings.without_repeats(docs, group=group).collect())
    assert got == want
    assert repeated_strings.without_repeats(none).count() == 0


@pytest.mark.parametrize("group", [near_duplicates.GROUP, 1])
def test_near_duplicates_equal_brute_force(docs, rows, none, group):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None)
           for r in set(root)}
    want = Counter((rows[i][0], len(sets[i]), ids[root[i]]) for i in range(len(rows)))
    assert Counter(tuple(r) for r in near_duplicates.with_components(docs, group=group).collect()) == want
    assert near_duplicates.with_components(none).count() == 0


def test_corpus_drops_near_duplicates_from_four_fifths_on(spark):
    # Made-up texts of 56 shingles; one other word changes 5 of them, so 51 of 61 are shared.
    texts = [prose(i, 60).split() for i in range(20)]
    pairs = [(2 * i + k, " ".join([*t[:30], "changed", *t[31:]] if k else t)) for i, t in enumerate(texts) for k in (0, 1)]
    df = spark.createDataFrame(pairs, "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, df, "").collect()} == set(range(0, 40, 2))
    assert near_duplicates.with_components(df).filter(near_duplicates.is_first()).count() == 40


def test_corpus_keeps_the_other_text_of_a_repeated_id(spark):
    # Made-up texts: id 2 has a copy of document 1 and a text of its own.
    rows = [(1, prose(1, 60)), (2, prose(1, 60)), (2, prose(2, 60))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, df, "").collect())) == [rows[0], rows[2]]


def test_pairs_on_a_common_template_are_all_linked(spark):
    # Made-up texts: 300 pairs, each with 30 words of its own after 70 that all have. Three other
    # words in the second of a pair leave 89 of 103 shingles shared.
    template, rows = prose(0, 70), []
    for i in range(300):
        own = prose(i + 1, 30).split()
        rows += [(2 * i, f"{template} {' '.join(own)}"),
                 (2 * i + 1, " ".join([template, *own[:12], "other", "words", "here", *own[15:]]))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.with_components(df, group=10).collect()}
    assert found == {i: i - i % 2 for i in range(600)}


def test_links_between_sets_are_complete():
    rng = np.random.default_rng(3)
    core = rng.integers(0, 2**62, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(core, 55, replace=False), rng.integers(0, 2**62, 3, dtype=np.uint64)]))
            for _ in range(60)]
    root = list(range(60))
    for _ in sets:
        for i in range(60):
            for j in range(60):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                    root[i] = root[j] = min(root[i], root[j])
    assert near_duplicates.linked_sets(sets).tolist() == root


def test_shards_are_gapless_and_grow_into_the_new_one(docs, rows, none):
    out = sharding.shuffled_shards(docs, 5, bucket_bytes=2000).select(
        "record", "shard", "slot", sharding.shard_of(F.col("record.doc_id"), 6).alias("grown")).collect()
    assert Counter(r["record"]["text"] for r in out) == Counter(r[1] for r in rows)
    for shard in range(5):
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown"] in (r["shard"], 5) for r in out)
    assert sharding.shuffled_shards(none, 5).count() == 0


def test_fingerprints_compare_a_text_with_its_edit(spark, docs, rows):
    tree = fingerprints.with_tree(docs, "text", "tree").select("text", fingerprints.fingerprint("tree").alias("f")).collect()
    found = {}
    for r in tree:
        assert found.setdefault(r["text"] or "", r["f"]) == r["f"]
    assert len(set(found.values())) == len(found)
    lines = [prose(i, 12) for i in range(20)]
    edited = [*lines[:7], "new line here", *lines[8:]]
    pair = spark.createDataFrame([("\n".join(lines), "\n".join(edited))], "a string, b string")
    pair = fingerprints.with_tree(fingerprints.with_tree(pair, "a", "x"), "b", "y")
    row = pair.select(fingerprints.edited_paragraphs("x", "y").alias("e"), fingerprints.likeness("x", "y").alias("l")).first()
    assert tuple(row["e"]) == (8, 8) and 0.7 < row["l"] < 1


@pytest.mark.parametrize("base", [0, 2 ** 62])
def test_next_document_is_exact_across_ranges(spark, base):
    keys = [base + 3 * i * i for i in range(500)]
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string").repartition(7)
    got = {r["k"]: r["n"] for r in fingerprints.with_next(df, "k", "v", "n").collect()}
    assert got == {k: str(keys[i - 1]) for i, k in enumerate(keys)}


def test_pieces_decode_to_the_text_and_depend_on_the_key(docs, none):
    words = pieces.default_vocabulary()
    out = pieces.encode(docs, words).collect()
    assert all(r["lossless"] for r in out)
    text = pa.array([prose(1, 50)] * 3)
    a, b, c = pieces.encode_texts(text, np.array([1, 1, 2], np.uint64), words).to_pylist()
    assert a == b != c
    assert pieces.encode(none, words).count() == 0


def test_piece_draws_follow_the_lattice():
    # Two ways to spell "ab": one piece of weight 0.3, or two of weight 0.5 each.
    words = pieces.Vocabulary([*[bytes([i]) for i in range(256)], b"a", b"b", b"ab", bytes([pieces.BLANK])],
                              np.array([0.0] * 256 + [0.5, 0.5, 0.3, 1.0]))
    out = pieces.encode_texts(pa.array(["ab"] * 20000), np.arange(20000).astype(np.uint64), words).to_pylist()
    share = sum(258 in p for p in out) / len(out)
    assert share == pytest.approx(0.3 / 0.55, abs=0.02)


def spark_row(df, character, times):
    return df.sparkSession.createDataFrame([(character, times)], "next string, times int")


def test_perplexity_figures_equal_plain_counts(docs, rows, none):
    model = perplexity.train(docs)
    # After each context, the characters that followed it and what is left to all others add up to 1.
    followers = model.levels[-1].select(F.substring("gram", 1, 3).alias("context"), F.substring("gram", 4, 1).alias("next"))
    every = (followers.select("context").distinct().limit(20)
             .crossJoin(model.levels[0].select(F.col("gram").alias("next"), F.lit(1).alias("times"))
                        .unionByName(spark_row(docs, "\u2603", perplexity.CHARACTERS - model.levels[0].count()))))
    grams = every.select(F.concat("context", "next").alias("gram"), "context", "times")
    sums = (grams.join(model.look_up(grams.select("gram")), "gram").groupBy("context")
            .agg(F.sum(F.col("chance") * F.col("times")).alias("sum")).toPandas()["sum"])
    assert len(sums) == 20 and sums.to_numpy() == pytest.approx(1, abs=1e-6)
    out = Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
                  for r in perplexity.with_verdict(perplexity.measure(docs, model)).collect())
    want = Counter()
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        three = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if three[t] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[key, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
             len(lines) - len(set(lines)), len(covered)] += 1
    assert out == want
    assert perplexity.with_verdict(perplexity.measure(none, perplexity.train(none))).count() == 0


def test_repeated_words_do_not_depend_on_the_next_text():
    texts = ["red green blue red green", "blue red green", "blue blue blue blue", "one two three one two three"]
    model = perplexity.Known.of([], np.zeros(0))
    for order in (texts, texts[::-1]):
        found = perplexity.text_figures(pa.array(order), model)["n_repeat_words"]
        assert dict(zip(order, found.tolist())) == dict(zip(texts, [0, 0, 4, 6]))


def test_perplexity_tells_all_characters_apart(spark, docs):
    # Made-up text in three scripts; the second has the first one's capitals, accents and signs exchanged.
    text = " ".join(f"ABBA {w} Ünder смотри 漢字" for w in prose(1, 80).split())
    swapped = text.translate(str.maketrans("ABÜти漢字", "GHÖим字漢"))
    df = spark.createDataFrame([(1, text, "en"), (2, swapped, "en")], "doc_id long, text string, lang string")
    known = perplexity.train(df.where("doc_id = 1"))
    found = {r["doc_id"]: r["perplexity"] for r in perplexity.measure(df, known).collect()}
    assert found[2] > 5 * found[1]


def test_perplexity_does_not_depend_on_what_is_sent_to_executors(docs):
    every, few = [perplexity.measure(docs, perplexity.train(docs, common=n)).toPandas()["perplexity"] for n in (1 << 21, 50)]
    assert sorted(few) == pytest.approx(sorted(every), rel=1e-9)


def test_raked_weights_meet_all_targets(spark, docs, rows, none):
    cells = spark.createDataFrame([(s, l, 10 + 7 * s * l + s) for s in range(4) for l in range(3)], "s int, l int, tokens long")
    fit = mixing.rake(cells, ["s", "l"], temper=0.5, sweeps=12).toPandas()
    for margin in "sl":
        real = fit.groupby(margin)["tokens"].sum() ** 0.5
        got = (fit["ratio"] * fit["tokens"]).groupby(fit[margin]).sum()
        assert got.to_numpy() / got.sum() == pytest.approx((real / real.sum()).to_numpy(), rel=1e-3)
    out = mixing.with_chances(docs).collect()
    assert len(out) == len(rows) and all(0 < r["chance"] <= 1 for r in out)
    assert mixing.sample_mixture(docs).columns == docs.columns and mixing.sample_mixture(none).count() == 0


def test_drawn_tokens_meet_all_targets(spark):
    # Made-up documents; one source and one language are rare.
    df = spark.createDataFrame([(i, prose(i, 30), None if i % 40 == 0 else "en", "rare" if i % 50 < 2 else "ab"[i % 2])
                                for i in range(600)], "doc_id long, text string, lang string, source string")
    out = mixing.with_chances(df).select("record.source", "record.lang", "topic", "tokens", "chance").toPandas()
    for margin in ("source", "lang", "topic"):
        by = out[margin].fillna("none")
        real = out["tokens"].groupby(by).sum() ** mixing.TEMPER
        drawn = (out["tokens"] * out["chance"]).groupby(by).sum()
        assert (drawn / drawn.sum()).to_numpy() == pytest.approx((real / real.sum()).to_numpy(), rel=0.01)


def test_given_targets_are_met(spark):
    # Made-up documents; the targets turn the real shares around.
    df = spark.createDataFrame([(i, prose(i, 30), [None, "en", "de", "fr"][i * 7 % 4], "ab"[i % 5 == 0]) for i in range(600)],
                               "doc_id long, text string, lang string, source string")
    want = {"source": {"a": 0.3, "b": 0.7}, "lang": {None: 0.1, "fr": 0.5, "absent": 0.2}}
    out = mixing.with_chances(df, targets=want).select("record.source", "record.lang", "tokens", "chance").toPandas()
    drawn = out["tokens"] * out["chance"] / (out["tokens"] * out["chance"]).sum()
    assert drawn.groupby(out["source"]).sum().to_dict() == pytest.approx(want["source"], rel=0.01)
    by_lang = drawn.groupby(out["lang"].fillna("none")).sum()
    assert (by_lang["none"], by_lang["fr"]) == pytest.approx((0.1, 0.5), rel=0.01)
    assert by_lang["en"] == pytest.approx(0.2, rel=0.05) and by_lang["de"] == pytest.approx(0.2, rel=0.05)
    with pytest.raises(ValueError, match="leave nothing"):
        mixing.with_chances(df, targets={"source": {"a": 1.0}})


def test_toxicity_knows_misspellings_and_long_texts():
    # Made-up training texts; the words stand for insults.
    rng = random.Random(0)
    bad = ["grumblefoot", "snotwhistle"]
    texts = [prose(i, 60) for i in range(400)]
    toxic = np.array([float(i % 2) for i in range(400)])
    for i in range(1, 400, 2):
        words = texts[i].split()
        words[rng.randrange(60)] = rng.choice(bad)
        texts[i] = " ".join(words)
    model = toxicity.fit(texts, toxic, toxicity.Settings(bits=14))
    clean, long = prose(1000, 60), prose(1001, 3000)
    score = toxicity.score_texts(pa.array([clean, clean + " grumblefoots", long, long + " snotwhistel ", "", None]), model)
    assert (score >= 0.5).tolist() == [False, True, False, True, False, False]


def test_language_is_right_on_held_out_documents(spark):
    out = language.language_report(spark, data_dir("sf0.01")).join(
        spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")), "doc_id").where("held_out")
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_reports_take_empty_and_odd_inputs(docs, none):
    for df in (docs, none):
        model = language.train(df)
        assert language.predict(df, model).count() == df.count()
        assert {r["lang_pred"] for r in language.predict(df.where("text is null or text = ''"), model).collect()} <= {"und"}
        marks = df.select("doc_id", F.lit(None).cast("int").alias("toxic"))
        assert toxicity.with_scores(df, toxicity.train(df, marks)).count() == df.count()


def test_edit_report_digests(spark):
    r = fingerprints.edit_report(spark, data_dir("odd")).orderBy(F.desc("doc_id")).limit(2).collect()
    texts = {x["doc_id"]: x["text"] or "" for x in spark.read.parquet(
        os.path.join(data_dir("odd"), "documents.parquet")).select("doc_id", "text").collect()}
    text, following = texts[r[0]["doc_id"]], texts[r[1]["doc_id"]]
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    assert r[0]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


@pytest.mark.parametrize("step", ["pieces", "anchors"])
def test_memory_does_not_grow_with_the_texts_of_a_batch(step):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("aeiourstln", k=rng.randint(3, 9))) for _ in range(600)) for _ in range(500)]
    vocabulary = pieces.default_vocabulary()
    vocabulary.trie, vocabulary.spelling, vocabulary.byte_pieces
    batch = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array(texts), pa.array([[0]] * 500, pa.list_(pa.int64()))],
                                       names=["version", "text", "known"])

    def work() -> None:
        if step == "pieces":
            pieces.encode_texts(batch.column(1), np.arange(500).astype(np.uint64), vocabulary)
        else:
            list(repeated_strings.known_anchors(iter([batch])))

    work()  # tables that are kept for later texts are made once
    tracemalloc.start()
    try:
        work()
        assert tracemalloc.get_traced_memory()[1] < {"pieces": 200e6, "anchors": 40e6}[step]
    finally:
        tracemalloc.stop()
