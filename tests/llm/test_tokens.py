"""Spelling variants, tokenizer alignment and toxicity on rows made up for the tests."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dataloom.llm.spelling import letter_runs, spelling_variants
from dataloom.llm.token_alignment import align_tokenizers, byte_letters, shared_ends
from dataloom.llm.token_counts import read_model
from dataloom.llm.toxicity import held_out, score_toxicity, train_toxicity


def expected_variants(uses):
    counts = {w: n for w, n in collections.Counter(uses).items() if w and len(w) >= 5 and n >= 3}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            forms[w] = best

    def root(w):
        while w in forms:
            w = forms[w]
        return w

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("max_blocks", [4 << 20, 3])
def test_spelling_variants_equal_all_pairs(spark, max_blocks):
    draw = random.Random(4)
    words = ["".join(draw.choices("abéÿ", k=draw.randint(4, 7))) for _ in range(120)]
    chain = ["chains"] * 40 + ["chain"] * 20 + ["chai"] * 90 + ["chainé"] * 10 + ["xchainé"] * 5 + ["llama", "lama"] * 4
    uses = draw.choices(words, k=1500) + chain + [None, "a" * 5000, "a" * 5000, "a" * 5000, "a" * 4999] * 3
    table = spark.createDataFrame([(w, "clash") for w in uses], "word string, n string").repartition(3)
    found = spelling_variants(table, max_blocks=max_blocks)
    rows = [tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected_variants(uses)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été É2a_B-c", "x"), (2, None, "y"), (None, "ÀB", "z"), (3, "", "")], "id int, text string, word string")
    assert sorted(map(str, letter_runs(docs).collect())) == sorted(
        f"Row(id={i}, word='{w}')" for i, w in [(1, "Été"), (1, "É"), (1, "a"), (1, "b"), (1, "c"), (None, "Àb")])
    assert spelling_variants(letter_runs(docs.limit(0))).collect() == []


def test_shared_ends_are_the_intersection():
    draw = np.random.default_rng(2)
    for n in (1, 2, 5, 60, 800):
        for share in (0.02, 0.3, 1.0):
            a, b = (np.unique(np.r_[np.flatnonzero(draw.random(n) < share), n]) for _ in range(2))
            assert (a[shared_ends(a, b)] == np.intersect1d(a, b)).all()


def expected_alignment(texts):
    first, second = Tokenizer.from_buffer(read_model(name="byte_bpe_50k.json")), SentencePieceProcessor(model_proto=read_model())
    first.encode_special_tokens = True
    letters = byte_letters()
    spelled = {i: bytes(letters[c] for c in t) for t, i in first.get_vocab().items() if t != "<|endoftext|>"}
    piece = lambda i: (bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                       else second.id_to_piece(i).replace("▁", " ").encode())
    rows = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        sides = [(i, spelled[i]) for i in a], [(i, piece(i)) for i in b]
        if any(b"".join(w for _, w in side) != (" " + (text or "")).encode() for side in sides):
            rows.append(([], [], [], []))
            continue
        ends = [np.cumsum([len(w) for _, w in side]).tolist() for side in sides]
        groups, links, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            upto = [e.index(end) + 1 for e in ends]
            parts = [ids[k:n] for ids, k, n in zip((a, b), at, upto)]
            groups.append("|".join(",".join(map(str, p)) for p in parts))
            links.append((parts[0][-1], parts[1][-1]))
            at = upto
        rows.append((a, b, groups, links))
    counts = collections.Counter(link for row in rows for link in row[3])
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for a, b, groups, links in rows]


def test_alignment_equals_plain_python(spark):
    texts = ["the cat sat", "the cat sat", None, "", " ", "  two  spaces\n\nand lines\t", "naïve 日本語 😀 é", "<|endoftext|> </s> <s>",
             "x" * 3000, "a ▁ mark", "nul \x00 byte", "ﬁne ½ ①", "The end.\r\n", "word " * 20000]
    docs = spark.createDataFrame([(i if i % 5 else None, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, n_a int")
    found = align_tokenizers(docs.repartition(4), read_model(name="byte_bpe_50k.json"), read_model())
    expected = [(i if i % 5 else None, *row) for i, row in enumerate(expected_alignment(texts))]
    assert sorted(map(str, (tuple(r) for r in found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()))) == sorted(map(str, expected))
    assert align_tokenizers(docs.limit(0), read_model(name="byte_bpe_50k.json"), read_model()).collect() == []


@pytest.fixture(scope="module")
def comments():
    """Invented comments; the toxic ones hold mild insults made up for the test."""
    draw = random.Random(8)
    plain = ["".join(draw.choices(["ka", "to", "mi", "ren", "sul", "ve", "po"], k=draw.randint(1, 4))) for _ in range(400)]
    insults = ["blockhead", "nitwit", "dunderpate"]
    rows = []
    for i in range(1500):
        words, toxic = draw.choices(plain, k=draw.randint(3, 60)), i % 6 == 0
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(insults) + draw.choice(["", "s", "!", "ish"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxic_texts_are_told_from_others(spark, comments):
    table = spark.createDataFrame(comments, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic").union(spark.sql("select null, 1 union all select 5000, null"))
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    unseen = [r["doc_id"] for r in table.where(held_out(F.col("doc_id"))).collect()]
    assert 200 < len(unseen) < 400
    assert np.mean([scored[i]["predicted"] == comments[i][2] for i in unseen]) > 0.98
    odd = ["you nit wit n i t w i t", "NITWIT", "a nit-wit", "dunderxpate", "blockkhead", "blockhed", "a " * 50000 + "nitwit", "x" * 100000, "", None, "kato miren", "日本語"]
    rows = spark.createDataFrame([(t, "clash") for t in odd], "text string, score string").select("text", "score", F.lit(None).alias("doc_id"))
    found = [r["predicted"] for r in score_toxicity(rows.coalesce(1), model).collect()]
    assert found == [1] * 7 + [0] * 5
    assert score_toxicity(rows.limit(0), model).collect() == []


def test_without_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "nitwit"), (2, None)], "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["predicted"] for r in score_toxicity(docs, model).collect()] == [0, 0]
