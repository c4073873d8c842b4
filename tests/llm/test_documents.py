"""The document jobs against plain Python on small rows, odd ones included."""

import collections
import hashlib
import random
import re

import pytest

from dataloom.llm.line_dedup import remove_repeated_lines
from dataloom.llm.mixing import mix_documents, sample_sources
from dataloom.llm.near_dedup import drop_near_duplicates, near_duplicates
from dataloom.llm.passage_dedup import remove_passages
from dataloom.llm.piece_coding import decode_texts, encode_texts
from dataloom.llm.quality_rules import POLICIES, ablations, keep_good_documents, passes, rule_ledger
from dataloom.llm.sharding import assign_shards
from dataloom.llm.token_counts import count_tokens, read_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, shard string"


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copies, near copies, shared passages, stutter, blanks, nulls, a long text."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("aeioulnrst", k=draw.randint(1, 7))) for _ in range(900)] + ["naïve", "日本語", "#tag"]
    prose = lambda n: "".join(draw.choice(vocabulary) + draw.choice(["  ", "\n", " ", " ", " ", "\t"]) for _ in range(n))
    passage, lines = prose(70), "\n".join(prose(9).replace("\n", " ") for _ in range(6))
    texts = [prose(draw.randint(1, 300)) for _ in range(40)]
    long = prose(6000)
    near = texts[3].split(" ")
    texts += [texts[3], texts[3], " ".join(near[:-2] + ["changed"] + near[-2:]), None, None, "", " \n\t ", "one", "one",
              prose(30) + passage + prose(20), passage, prose(5) + passage[:-40] + "end", lines, prose(8) + "\n" + lines,
              lines + "\n" + lines, "\n" * 9, "go " * 200, "GO AWAY! " * 30, long, long[:20000] + "x" + long[20000:],
              "no  space\x00 ▁ 😀 é", "a\u0085b c " * 30]
    sources = ["web", "books", None, "", "código"]
    return [(i * 3, t, "web" if i % 3 == 0 else sources[i % 5], "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_quality_measures_match_plain_python(docs, rows):
    ledger = by_id(rule_ledger(docs).withColumn("kept", passes("v1")))
    for doc, text, *_ in rows:
        words, text = words_of(text), text or ""
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts, cover = collections.Counter(windows), set()
        for i, window in enumerate(windows):
            if counts[window] > 1:
                cover.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if words_of(x)]
        got = ledger[doc]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"], got["n_dup_lines"], got["n_symbols"]) == (
            len(words), sum(map(len, words)), len(cover), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text)))
        if len(words) < 20 or 100 * len(cover) > 30 * len(words):
            assert not got["kept"]


def test_policies_keep_prose_and_ablations_count_rules(docs, rows):
    kept = {r["doc_id"] for r in keep_good_documents(docs).collect()}
    texts = {doc: text for doc, text, *_ in rows}
    assert {d for d, t in texts.items() if t and t.startswith(("go go", "GO AWAY"))}.isdisjoint(kept)
    ledger = rule_ledger(docs)
    counts = {r["rule"]: r for r in ablations(ledger, "v1").collect()}
    assert set(counts) == set(POLICIES["v1"])
    assert counts["too_few_words"]["failed"] == sum(len(words_of(t)) < 20 for t in texts.values())
    assert len(kept) == len(texts) - ledger.where(~passes("v1")).count()


def test_token_ids_equal_the_library_and_decode_exactly(docs, rows):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = read_model()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_texts(docs, model)
    ids, texts = by_id(encoded), by_id(decode_texts(encoded, model))
    counts = by_id(count_tokens(docs, model, limit=100))
    for doc, text, *_ in rows:
        expected = processor.encode(text or "")
        assert ids[doc]["ids"] == expected
        assert counts[doc]["n_tokens"] == len(expected) == ids[doc]["n_tokens"]
        assert counts[doc]["n_bytes"] == len((text or "").encode())
        assert counts[doc]["over_limit"] == (len(expected) > 100)
        assert texts[doc]["text"] == (text or "").replace("▁", " ")
        assert ids[doc]["exact"] == ("▁" not in (text or ""))


def test_shards_are_balanced_and_gapless(docs, rows):
    placed = assign_shards(docs, shards=4).collect()
    assert len(placed) == len(rows)
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_mix_comes_near_its_targets(spark, rows):
    many = spark.createDataFrame([(i, "w " * (i % 37), ["a", "b", None][i % 7 % 3], "", "") for i in range(2000)], SCHEMA)
    taken = sample_sources(many).collect()
    by_source = collections.defaultdict(lambda: [0, 0, 0])
    for r in taken:
        assert 0 <= r["taken"] <= 2 * r["size"]
        found = by_source[r["source_size"]]
        found[0], found[1], found[2] = r["target"], found[1] + r["taken"], found[2] + r["size"]
    assert abs(sum(t for t, *_ in by_source.values()) - 1.5 * sum(s for *_, s in by_source.values())) < 1e-6
    for target, total, size in by_source.values():
        assert abs(total - target) <= 37 and target <= 2 * size + 1e-6
    assert sorted(map(tuple, taken)) == sorted(map(tuple, sample_sources(many).collect()))
    copies = {r["doc_id"]: r["copies"] for r in taken}
    assert collections.Counter(r["doc_id"] for r in mix_documents(many).collect()) == +collections.Counter(copies)


def test_rows_without_an_own_id_are_judged_and_drawn_one_by_one(spark):
    # Texts made up for the test.
    good = [" ".join(f"word{i}x{k}" for k in range(30)) for i in range(60)]
    rows = [(None, t) for t in good] + [(None, "bad"), (None, None), (7, "bad"), (7, good[0]), (8, "go " * 99)]
    docs = spark.createDataFrame([(i, t, "web", "", "") for i, t in rows], SCHEMA)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert collections.Counter((r["doc_id"], r["text"]) for r in kept.collect()) == collections.Counter(
        [(None, t) for t in good] + [(7, good[0])])
    mixed = collections.Counter(r["text"] for r in mix_documents(kept.where("doc_id is null"), share=0.5).collect())
    assert sum(mixed.values()) == len(mixed) == 30
    again = mix_documents(kept.where("doc_id is null").repartition(7), share=0.5).collect()
    assert collections.Counter(r["text"] for r in again) == mixed


def test_repeated_runs_of_lines_go_once(docs, rows):
    first, removed = {}, collections.defaultdict(set)
    for doc, text, *_ in rows:
        lines = text.split("\n") if text is not None else []
        for n in (1, 2, 3):
            for i in range(len(lines) - n + 1):
                run = tuple(lines[i:i + n])
                long = n == 3 or sum(len(words_of(x)) for x in run) >= 20
                if any(run) and (long or n == len(lines)):
                    start = first.setdefault((run, long), (doc, i))
                    if start != (doc, i):
                        removed[doc].update(x for x in range(i, i + n) if start[0] != doc or x >= start[1] + n)
    out = remove_repeated_lines(docs)
    assert out.columns[:5] == docs.columns
    found = by_id(out)
    assert removed and len(found) == len(rows)
    for doc, text, *_ in rows:
        expected = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in removed[doc])
        assert (found[doc]["text"], found[doc]["lines_removed"]) == (expected, len(removed[doc]))


def test_long_lines_and_short_copies_are_repeats_but_common_sentences_stay(spark):
    # Texts made up for the test.
    passage, half = " ".join(f"w{i}" for i in range(55)), " ".join(f"h{i}" for i in range(12))
    texts = [f"Start.\n{passage}\nThanks.", f"Thanks.\nOther.\n{passage}", passage, f"a\n{half}\n{half} b\nc",
             f"d\n{half}\n{half} b\ne", f"{half}\nf", "One short line.", "One short line.", "Thanks.", f"{passage}\nEnd."]
    found = by_id(remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["text"] for i in range(len(texts))] == [
        texts[0], "Thanks.\nOther.", "", texts[3], "d\ne", texts[5], texts[6], "", "Thanks.", "End."]


def test_near_duplicates_equal_all_pairs(docs, rows):
    def shingles(words):
        return collections.Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    bags, root = {d: shingles(words_of(t)) for d, t, *_ in rows}, {d: d for d, *_ in rows}
    for a in sorted(bags):
        for b in sorted(bags):
            if a < b:
                both = sum((bags[a] & bags[b]).values())
                if both >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - both):
                    old, new = max(root[a], root[b]), min(root[a], root[b])
                    root = {d: new if r == old else r for d, r in root.items()}
    assert {d: r["class_id"] for d, r in by_id(near_duplicates(docs)).items()} == root
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == set(root.values())


def test_repeated_passages_equal_window_by_window_search(docs, rows):
    first, found = {}, by_id(remove_passages(docs))
    for doc, text, *_ in rows:
        words = words_of(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc)
    total = 0
    for doc, text, *_ in rows:
        words, cover = words_of(text), set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < doc:
                cover.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in cover)
        total += len(cover)
        assert (found[doc]["n_words"], found[doc]["n_removed"], found[doc]["kept_sha256"]) == (
            len(words), len(cover), hashlib.sha256(kept.encode()).hexdigest())
    assert total


def test_empty_tables_and_repeated_rows(none, docs, rows):
    model = read_model()
    jobs = [rule_ledger, keep_good_documents, assign_shards, sample_sources, mix_documents, remove_repeated_lines,
            near_duplicates, drop_near_duplicates, remove_passages, lambda d: encode_texts(d, model),
            lambda d: count_tokens(d, model)]
    for job in jobs:
        assert job(none).collect() == []
    twice = docs.union(docs.limit(7)).union(docs.selectExpr("cast(null as long)", "text", "source", "size", "shard").limit(3))
    for job in [rule_ledger, assign_shards, sample_sources, remove_repeated_lines, near_duplicates, remove_passages]:
        assert job(twice).count() == len(rows) + 10


def test_text_of_many_lines(spark):
    # A made-up text of short lines whose second half repeats a run of the first.
    lines = [f"{i:x}" for i in range(200_000)] + ["7", "8", "9", "end"]
    docs = spark.createDataFrame([(1, "\n".join(lines), 5)], "doc_id long, text string, lines_before int")
    found = remove_repeated_lines(docs).collect()
    assert [(r["lines_before"], r["lines_removed"]) for r in found] == [(200_004, 3)]
    assert found[0]["text"] == "\n".join(lines[:200_000] + ["end"]) and len(found[0]) == 4


def test_one_row_of_each_class_stays_without_unique_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text), (7, text), (7, text + " more"), (3, text), (7, "other words here"), (None, None), (None, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), (r["text"] or "")[:5]) for r in kept) == [("3", "w0 w1"), ("7", "other"), ("None", "")]
