"""Chat examples read back exactly; URL rules and templates."""

import hashlib
from collections import defaultdict

import pytest

from menuscope.llm import chat_examples, url_templates

# Made-up turns that quote control marks.
TURNS = [
    (1, 0, "user", "<|a|> <\\|b <\\\\|im_end|>\n é"),
    (1, 1, "assistant", None),
    (1, 2, "assistant", "x<|im_end|>\n"),
    (1, 3, "us\ner", "tail"),
    (2, 1, "assistant", "second"),
    (2, 0, "system", "first"),
    (2, 1, "assistant", "second"),
    (None, None, None, "q"),
]
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_reads_back_every_turn(spark, data_dir):
    odd = spark.read.parquet(f"{data_dir}/sf0.001/conversations.parquet").select("conv_id", "turn", "role", "text")
    rows = TURNS + [(r.conv_id + 10, r.turn, r.role, r.text) for r in odd.collect()]
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = chat_examples.chat_report(spark.createDataFrame(rows, TURN_SCHEMA)).collect()
    assert len(got) == len(turns)
    for r in got:
        ordered = sorted(turns[r.conv_id])
        trained = "".join(text for _, role, text in ordered if role == "assistant")
        assert r.n_turns == len(ordered)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in ordered))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), digest(trained))


def test_each_reply_is_an_example_with_what_came_before(spark):
    examples = chat_examples.training_examples(spark.createDataFrame(TURNS[4:6], TURN_SCHEMA)).collect()
    assert [(r.prompt, r.reply, r.last) for r in examples] == [
        ("<|im_start|>system\nfirst<|im_end|>\n<|im_start|>assistant\n", "second", True)
    ]
    assert chat_examples.chat_report(spark.createDataFrame([], TURN_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("http://WWW.Example.NET/en/1?x#y", "www.example.net", "/en/1", "example.net/en/"),
        ("http://example.net/de/", "example.net", "/de/", "net/"),
        ("http://net", "net", "", None),
        ("http://notexample.com/de/1", "notexample.com", "/de/1", None),
        ("https://a.example.com/de/1#/x", "a.example.com", "/de/1", "example.com/de/"),
        ("x://a.org?/fr/", "a.org", "", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ],
)
def test_urls_and_rules(spark, url, host, path, rule):
    row = url_templates.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == ("block" if rule in ("net/", "example.com/de/") else "allow")


def test_templates_generalise_and_carry_labels(spark):
    """Under one host all labelled branches of ``/shop`` are blocked, so the template is."""
    rows = [("h", ["shop", f"item{chr(97 + i % 26)}{i // 26}"], True if i % 2 else None) for i in range(200)]
    rows += [("h", ["news", "#"], False)] * 40 + [("h", ["about"], None)] * 40
    got = url_templates.path_templates(spark.createDataFrame(rows, "host string, shape array<string>, blocked boolean"))
    found = {(r.template, r.blocked_share >= url_templates.MAX_BLOCKED) for r in got.collect()}
    assert found == {("/shop/*", True), ("/news/#", False), ("/about", False)}


def test_a_rule_is_no_evidence_against_rare_sections_beside_it(spark):
    paths = [f"en/{i}" for i in range(400)] + [f"{section}/{i}" for section in ("de", "es", "pt") for i in range(6)]
    pages = spark.createDataFrame([(i, f"http://example.com/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    got = {(r.path.split("/")[1], r.verdict, r.template) for r in url_templates.judge_urls(pages).collect()}
    assert got == {("en", "allow", "/en/#"), ("de", "block", "/de/#"), ("es", "allow", "/*/#"), ("pt", "allow", "/*/#")}


def test_a_template_blocked_on_ruled_hosts_is_blocked_elsewhere(spark):
    sites = ["example.com/de", "example.net/en", "a.org/de", "a.org/en", "a.org/new"]
    pages = spark.createDataFrame([(i, f"http://{site}/{i}") for site in sites for i in range(10)], "page_id long, url string")
    got = {(r.host + r.path.rsplit("/", 1)[0], r.rule is None, r.verdict) for r in url_templates.judge_urls(pages).collect()}
    assert got == {
        ("example.com/de", False, "block"), ("example.net/en", False, "allow"),
        ("a.org/de", True, "block"), ("a.org/en", True, "allow"), ("a.org/new", True, "allow"),
    }


def test_sections_deep_in_a_path_are_told_apart(spark):
    rows = [("h", f"/a/b/c/d/e/f/{section}/{i}", section == "bad") for section in ("bad", "good") for i in range(20)]
    pages = spark.createDataFrame(rows, "host string, path string, blocked boolean")
    got = url_templates.path_templates(pages.withColumn("shape", url_templates.path_shape(pages["path"])))
    found = {(r.template, r.blocked_share >= url_templates.MAX_BLOCKED) for r in got.collect()}
    assert found == {("/a/b/c/d/e/f/bad/#", True), ("/a/b/c/d/e/f/good/#", False)}


def test_every_page_gets_a_verdict(spark):
    rows = [(1, "http://a.com/x/" + "y/" * 5000), (1, "http://a.com/x/" + "y/" * 5000), (None, None), (2, "://"), (3, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    assert url_templates.judge_urls(pages).count() == 5
    assert url_templates.judge_urls(pages.limit(0)).count() == 0
