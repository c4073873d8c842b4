"""Pages, vectors, graph components and the search structures, against plain Python."""

import collections
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dataloom.llm import page_text
from dataloom.llm.components import components
from dataloom.llm.near_dedup import bag_signatures, mixed, shingle_counts
from dataloom.llm.page_text import PageBlocks, common_lines, page_texts
from dataloom.llm.tables import BATCH_BYTES, ship_library
from dataloom.llm.vector_search import nearest_vectors
from dataloom.llm.words import text_blocks


def test_marked_articles_and_page_differences(spark):
    # Pages made up for the test.
    site = ("<body><div>Our site</div><p>{0} <i>x</i> &lt;y&gt;<br>z<p>more {0}<div class='ad'>buy</div>"
            "<!-- p --><script>var a='</p>';</script><div>(c) Our site</div>")
    article = ("<nav><a>Home</a></nav><article><h1>Title</h1><p>a &amp; b<p>c\n d<aside>no</aside>"
               "<div id=comments>hi</div></article><footer>f</footer>")
    rows = [(1, "http://a.b/x/1", site.format("one")), (2, "http://a.b/x/2?q", site.format("two")),
            (3, "https://a.b/x/3", site.format("three")), (4, None, site.format("four")), (5, "x", None),
            (6, "http://a.b/y", article), (7, "http://a.b/y", article), (8, "http://c.d/", "<p>cut <b>off</b> &am<a hre"),
            (9, "http://e.f/1", "<p>same"), (10, "http://e.f/2", "<p>same")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_texts(pages).collect()}
    assert found == {1: "one x <y> z\nmore one", 2: "two x <y> z\nmore two", 3: "three x <y> z\nmore three",
                     4: "Our site\nfour x <y> z\nmore four\n(c) Our site", 5: "", 6: "Title\na & b\nc d",
                     7: "Title\na & b\nc d", 8: "cut off &am", 9: "same", 10: "same"}
    assert page_texts(pages.limit(0)).collect() == []


def test_pages_with_an_article_are_compared_too(spark):
    # Pages made up for the test: the site's lines stand within <main>, and both articles quote one line.
    page = "<main><div>Read our paper</div><p>Lead {0}</p><article><p>text {0}</p><p>same quote</p></article><div>Write to us</div></main>"
    pages = spark.createDataFrame([(k, f"http://a.b/{k}", page.format(k)) for k in (1, 1, 2, 3)], "page_id int, url string, html string")
    found = sorted((r["page_id"], r["text"]) for r in page_texts(pages).collect())
    assert found == [(k, f"Lead {k}\ntext {k}\nsame quote") for k in (1, 1, 2, 3)]


def test_neighbours_meet_across_stretches_and_nothing_is_broadcast(spark, monkeypatch, capsys):
    # Pages made up for the test: each shares one line with the page before it and one with the page after it.
    monkeypatch.setattr(page_text, "STRETCH", 2)
    rows = [(k, f"http://a.b/{k}", f"<p>both {k}<p>own {k}<p>both {k + 1}") for k in range(1, 8)]
    found = page_texts(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {
        k: "both 1\nown 1" if k == 1 else "own 7\nboth 8" if k == 7 else f"own {k}" for k in range(1, 8)}
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article><p>one<p>two</article><div class=comments><article>hi</article></div>",
    "<html class='no-js modal'><body class=modal><div class='share content'><article class='share-post'><p>one<p>two</article></div>",
    "<body><div id=menu>go</div><main><p class='related-text'>one</p><div class='ad big'>buy</div><p>two</main>"])
def test_names_of_the_articles_own_elements_hide_nothing(page):
    # Pages made up for the test.
    assert [text for text, main in PageBlocks(page).blocks if main] == ["one", "two"]


def test_common_lines_are_a_longest_common_subsequence():
    draw = np.random.default_rng(3)
    for _ in range(60):
        a, b = (list(draw.choice(list("abcd"), draw.integers(0, 14))) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        found = [x for x, same in zip(a, common_lines(a, b), strict=True) if same]
        rest = iter(b)
        assert all(x in rest for x in found) and len(found) == table[-1, -1]


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_nearest_vectors_equal_all_scores(spark, spread):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(6, 8))
    points = centres[draw.integers(0, 6, 900)] + spread * draw.normal(size=(900, 8))
    points[100:400] = points[100]  # a third of all rows are one vector
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, []), (1002, [None] * 8), (1003, [float("nan")] * 8), (1004, [float("inf")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, F.col("vec_id") % 50 == 0, query_rows=7, data_rows=250).collect()
    whole = np.floor(1024 * points).astype(np.int64)
    expected = []
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_large_vectors_and_repeated_queries_take_part(spark):
    draw = np.random.default_rng(3)
    sizes = [1.0] * 30 + [1e5, 3e9, 1e160, 1e300, 1.7e308, -1e300]
    rows = [(i, [float(x) for x in size * draw.uniform(-1, 1, 4)]) for i, size in enumerate(sizes)]
    vectors = spark.createDataFrame([*rows, rows[0], rows[0], rows[33]], "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, F.col("vec_id") % 3 == 0, k=5, query_rows=4, data_rows=9).collect()
    whole = {i: [int(Fraction(x) * 1024 // 1) for x in v] for i, v in rows}
    copies = collections.Counter({0: 3, 33: 2})
    expected, most = [], 2 ** 63 - 1
    for q in range(0, len(rows), 3):
        others = [i for i in whole for _ in range(copies[i] or 1) if i != q]
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i], strict=True)), i) for i in others)[:5]
        expected += [(q, rank + 1, i, max(-most, min(most, -s))) for rank, (s, i) in enumerate(scores)] * (copies[q] or 1)
    assert sorted(map(tuple, found)) == sorted(expected)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (2000, 2001), (2001, 2000)], "a long, b long")
    roots = {}
    for r in components(edges).collect():
        roots.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, roots.values())) == [list(range(301)), list(range(1000, 1200)), [2000, 2001]]


def test_bag_signatures_estimate_weighted_jaccard():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 9, (2, 50))
    names = mixed(np.arange(50, dtype=np.uint64))
    texts = np.r_[np.zeros((a > 0).sum(), int), np.ones((b > 0).sum(), int)]
    found = bag_signatures(texts, np.r_[names[a > 0], names[b > 0]], np.r_[a[a > 0], b[b > 0]], 2, 20000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.015


def test_workers_get_texts_in_batches_of_few_bytes(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    ship_library(spark)
    texts = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 1.1 * BATCH_BYTES


def test_measuring_a_large_batch_takes_memory_for_a_block_only():
    texts = pa.array([f"word{i} " * 500 for i in range(3000)])
    tracemalloc.start()
    for _, block in text_blocks(texts):
        bag_signatures(*shingle_counts(block, 5), len(block), 252)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
