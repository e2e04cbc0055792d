"""The trained models on held-out rows: block labeller and quality classifier."""

import numpy as np
import pytest

from menuscope.llm import main_text, quality_classifier
from menuscope.llm.html_blocks import page_blocks
from tests.llm.conftest import prose

PAGE = """<html><head><title>x</title></head><body><div class="header"><h1>Site</h1></div>
<ul class="menu"><li><a href=/>Home</a><li><a>News</a></ul>
<div id="cookie-notice">We use cookies &amp; more. <button>Accept</button></div>
<div class="content"><h1>A &lt;title&gt;</h1><p>First   paragraph of the story with <b>bold</b>&nbsp;text, and so on.
<p>Second one is here, longer than before.<div class="ad">Buy now cheap things for everyone in town</div></div>
<script>var a = "<p>no</p>";</script><!-- <p>no</p> -->
<div class="comments"><h3>Comments</h3><p>Great story, thanks for it. I really like it.</p></div>
<aside>Related: other stories</aside><form><label>Email</label><input></form><footer>Copyright</footer>"""


@pytest.fixture(scope="module")
def labeller():
    return main_text.trained_labeller()


def test_labels_of_unseen_layouts(labeller):
    rng = np.random.default_rng(12345)
    pages = [p for p in (main_text.layout(rng) for _ in range(300)) if p[0]]
    scores = labeller.scores([main_text.block_vectors(blocks) for blocks, _ in pages])
    right = [(s >= 0.5) == np.array(main) for s, (_, main) in zip(scores, pages)]
    assert np.concatenate(right).mean() > 0.99


def test_main_text_of_a_page(spark, labeller):
    article = "A <title>\nFirst paragraph of the story with bold text, and so on.\nSecond one is here, longer than before."
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", ""), (3, "w", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id or 0, r.text, r.n_chars) for r in main_text.extract(pages, labeller).collect())
    assert [g for g in got if g[0] != 1] == [(0, "", 0), (2, "", 0), (3, "", 0)]
    assert [g for g in got if g[0] == 1] == [(1, article, len(article))] * 2


def test_blocks_of_broken_markup():
    blocks = page_blocks("<p><b>a<br>b<p>c &eacute;<li>d<li>e</ul></b> f")
    assert [b.text for b in blocks] == ["a b", "c é", "d", "e", "f"]


@pytest.mark.parametrize("hidden", ["<template><li>a</template>", "<noscript><p>a</noscript>", "<object><div><p>a</object>"])
@pytest.mark.parametrize("before", ["", "<p>b", "<ul><li>b"])
def test_hidden_elements_end_with_what_is_open_inside(before, hidden):
    blocks = page_blocks(f"<body>{before}{hidden}<article><p>c</article>")
    assert [b.text for b in blocks] == ["b"] * bool(before) + ["c"]


def test_articles_of_real_layouts(spark, small_dir, labeller):
    for (html,) in spark.read.parquet(f"{small_dir}/pages.parquet").select("html").collect():
        want = "\n".join(b.text for b in page_blocks(html) if "article" in b.path)
        assert main_text.main_texts([html], labeller) == [want]


@pytest.mark.parametrize(
    "start",
    ["<html><head><title>x</title>", "<head><meta a=b><style>p{}</style>", "<title>x</title></head>", "<html><head><script>1</script></head>", "<html>", ""],
)
def test_head_and_body_tags_may_be_left_out(start):
    assert [b.text for b in page_blocks(start + "<h1>Hi</h1><p>All <b>text")] == ["Hi", "All text"]
    assert [b.text for b in page_blocks(start + "bare text<p>more")] == ["bare text", "more"]


def test_batches_do_not_change_the_text(spark, small_dir, labeller):
    pages = [r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("html").limit(40).collect()]
    pages.append("<body>" + "<ul><li><a>x</a></ul>" * 5_000 + "<article><p>A long story about a long page.</article>")
    alone = [main_text.main_texts([p], labeller)[0] for p in pages]
    assert main_text.main_texts(pages, labeller) == alone
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string"), labeller).count() == 0


def test_factorisation_identity():
    model = quality_classifier.FactorisationMachine(3)
    column, value = np.array([5, 9, 700]), np.array([0.5, -1.0, 2.0])
    v = model.factor[column]
    pairs = sum(value[i] * value[j] * v[i] @ v[j] for i in range(3) for j in range(i))
    got = model.score(np.zeros(3, int), column, value, 1)[0]
    assert got == pytest.approx(1 / (1 + np.exp(-pairs)))


def test_held_out_quality(spark, data_dir):
    rows = quality_classifier.quality_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    both = rows.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").collect()
    assert len(both) > 50
    assert sum(r.predicted == r.quality for r in both) / len(both) > 0.93


def test_odd_rows_get_a_score(odd_docs, labels):
    model = quality_classifier.train(odd_docs, labels)
    scores = quality_classifier.score(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 for r in scores)
    blank = quality_classifier.train(odd_docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score(odd_docs, blank).collect()} == {0.5}
    assert quality_classifier.score(odd_docs.limit(0), model).count() == 0
    assert prose(1, 5) == prose(1, 5)
