"""Packing, token alignment and the Merkle manifest against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidejoin.llm import alignment, manifest, packing
from tidejoin.llm.word_ids import WordEncoder
from tidejoin.session import share_library

VOCABULARIES = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(VOCABULARIES, "word_bpe_49k.json")
PAIR = (os.path.join(VOCABULARIES, "byte_bpe_50k.json"), os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, lang string, position long, path string, block long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnlmd") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty and very long texts, other scripts, repeated rows and ids, clashing columns."""
    texts = [None, "", " \n ", "one two", "One TWO  three", "naïve café İx.", "漢字かな交じり文" * 40, "don't <s> <|endoftext|> 😀\r\n",
             "a" * 3000, prose(1, 9000), *[prose(i, 5 * i) for i in range(2, 60)]]
    out = [(i, t, ["en", None, "de", ""][i * i % 7 % 4], 5, "x", 2 ** 60) for i, t in enumerate(texts)]
    return [*out, out[20], out[20], (None, prose(70, 9), "en", 5, "x", None), (7, prose(71, 9), "en", 5, "x", 1),
            *[(100 + i, prose(i, 8), "big", 5, None, 1) for i in range(1200)]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    share_library(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark, docs):
    return spark.createDataFrame([], SCHEMA)


def test_looked_up_words_have_the_ids_of_the_whole_text(rows):
    whole, rng = Tokenizer.from_file(WORDS), random.Random(4)
    letters = "abS'tT19.,-!_ \t\n\x1c\x85 　éÉéſİΣς漢ßⅧ①<|>"
    texts = [r[1] or "" for r in rows] + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(5000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert WordEncoder(WORDS).encode(texts) == want


def test_pieces_cover_each_document_once_and_fill_their_sequences(docs, rows, none):
    whole = Tokenizer.from_file(WORDS)
    out = packing.pack(docs, WORDS).collect()
    sequences, steps = defaultdict(list), Counter()
    for r in out:
        sequences[r["sequence_id"]].append(r)
        steps[r["step"]] += r["length"]
    for pieces in sequences.values():
        ends = np.cumsum([0, *[r["length"] for r in sorted(pieces, key=lambda r: r["offset"])]]).tolist()
        assert sorted(r["offset"] for r in pieces) == ends[:-1]
        assert ends[-1] <= 4096 and ends[-1] & (ends[-1] - 1) == 0 and {r["context"] for r in pieces} == {ends[-1]}
    assert max(steps.values()) == packing.STEP_TOKENS
    ids = {}
    for r in out:
        ids.setdefault((r["doc_id"], r["doc_tokens"]), Counter())[r["start"], bytes(r["ids"])] += 1
    want = Counter((r[0], *whole.encode(r[1] or "", add_special_tokens=False).ids, 2) for r in rows)
    for key, n in want.items():
        parts = sorted(ids[key[0], len(key) - 1].items())
        if n == 1 and sum(k[0] == key[0] for k in want) == 1:
            assert [i for (_, b), _ in parts for i in np.frombuffer(b, "<u4")] == list(key[1:])
            assert [s for (s, _), _ in parts] == np.cumsum([0, *[len(b) // 4 for (_, b), _ in parts]])[:-1].tolist()
    assert sum(r["length"] for r in out) == sum(n * (len(k) - 1) for k, n in want.items())
    assert packing.pack(none, WORDS).count() == 0


def test_packer_cuts_only_where_nothing_fits():
    packer = packing.Packer((4, 8, 16), 32)
    for name, tokens in zip("abcdefg", (10, 6, 5, 3, 20, 4, 0)):
        packer.add(name, tokens)
    packer.pack(last=True)
    pieces = [p for _, _, own in packer.done for p in own]
    assert sorted(Counter(n for n, *_ in pieces).items()) == [(n, 1 + (n == "e")) for n in "abcdef"]
    assert all(sum(p[2] for p in own) in (1, 2, 4, 8, 16) for *_, own in packer.done)


def plain_links(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    spans = [np.cumsum([0, *map(len, t)]) for t in (a, b)]
    return [(i, j) for i in range(len(a)) for j in range(len(b))
            if max(spans[0][i], spans[1][j]) < min(spans[0][i + 1], spans[1][j + 1])]


@pytest.mark.parametrize("block_links", [alignment.BLOCK_LINKS, 50])
def test_alignment_equals_brute_force(docs, rows, none, block_links):
    pieces, level = SentencePieceProcessor(model_file=PAIR[1]), Tokenizer.from_file(PAIR[0])
    level.encode_special_tokens = True
    letters = alignment.byte_letters()
    seen, total = {}, Counter()
    for text in {r[1] for r in rows if r[1] is None or len(r[1]) < 3000}:
        a = level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelled_a = [bytes(letters[c] for c in level.id_to_token(i)) for i in a]
        spelled_b = [bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        same = text and b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode()
        seen[text] = (a, b, plain_links(spelled_a, spelled_b)) if same else ([], [], [])
    short = [r for r in rows if r[1] in seen]
    for r in short:
        a, b, found = seen[r[1]]
        total.update((a[i], b[j]) for i, j in found)
    top = Counter()
    for (_, b), n in total.items():
        top[b] = max(top[b], n)
    want = Counter()
    for r in short:
        a, b, found = seen[r[1]]
        counts = [(total[a[i], b[j]], top[b[j]]) for i, j in found]
        want[r[0], len(a), len(b), len(found), sum(n == t for n, t in counts), sum(n for n, _ in counts)] += 1
    some = docs.where("text is null or length(text) < 3000")
    out = alignment.link_counts(some, *PAIR, block_links=block_links)
    got = Counter(tuple(r) for r in out.select("doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum").collect())
    assert got == want
    groups = alignment.align(some, *PAIR).select("doc_id", "groups").collect()
    digests = Counter((r["doc_id"], hashlib.sha256(r["groups"].encode()).hexdigest() if r["groups"] else "") for r in groups)
    assert digests == Counter((r["doc_id"], r["groups_sha256"]) for r in out.collect())
    assert alignment.link_counts(none, *PAIR).count() == alignment.align(none, *PAIR).count() == 0


def test_groups_hold_the_same_bytes_and_cannot_be_cut_further():
    groups = alignment.token_groups([1, 2, 3, 4], [5, 6, 7, 8, 9, 10], [2, 1, 4, 2], [1, 2, 2, 2, 1, 1])
    assert list(groups) == [([1, 2], [5, 6], [(1, 5), (1, 6), (2, 6)]), ([3], [7, 8], [(3, 7), (3, 8)]),
                            ([4], [9, 10], [(4, 9), (4, 10)])]


def test_words_aligned_one_by_one_equal_the_whole_text():
    both, rng = alignment.Aligner(*PAIR), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("abcé's9.  \n\t\x1c漢▁") for _ in range(rng.randint(1, 30)))
        assert both.align(text) == (both._align(text) or (0, 0, 0, "", b""))


def test_every_proof_leads_to_the_root_and_no_other_leaf_does(docs, rows, none):
    leaf = F.sha2(manifest.spelled(F.col("doc_id"), F.col("text")), 256)
    out = manifest.with_proofs(docs, leaf).withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    hashed = lambda text: hashlib.sha256(text.encode()).hexdigest()
    shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for r in rows:
        trees[r[2]].append((r[0] is not None, r[0] or 0, hashed(shown(r[0]) + shown(r[1]))))

    def root(nodes):
        while len(nodes) > 1:
            nodes = [hashed("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        return nodes[0]

    subroots = {k: root([d for *_, d in sorted(v)]) for k, v in trees.items()}
    top = root([subroots[k] for k in sorted(subroots, key=lambda k: (k is not None, k or ""))])
    assert {r["root"] for r in out} == {r["folded"] for r in out} == {top}
    assert all(r["subroot"] == subroots[r["record"]["lang"]] for r in out)
    assert Counter(tuple(r["record"]) for r in out) == Counter(rows)
    assert manifest.fold(hashed("another row"), out[0]["path"]) != top
    assert manifest.with_proofs(none, leaf).count() == 0


def test_a_tree_of_one_row_is_its_leaf(spark, docs):
    one = docs.where("doc_id = 3")
    row = manifest.with_proofs(one, F.lit("leaf")).first()
    assert (row["leaf"], row["path"], row["subroot"], row["root"]) == ("leaf", "", "leaf", "leaf")
