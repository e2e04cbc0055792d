"""Toxicity scores: the kernel against its definition, made-up insults, held-out labels."""

from itertools import combinations

import numpy as np
import pytest

from menuscope.llm import toxicity
from tests.llm.conftest import prose

INSULTS = ["blorgface", "snivelwit", "grubnose"]  # made up for the test


def toxic_prose(seed, changed=lambda w: w):
    words = prose(seed, 80).split(" ")
    for k in range(4):
        words.insert(15 * k + seed % 7, changed(INSULTS[(seed + k) % 3]))
    return " ".join(words)


@pytest.fixture(scope="module")
def learnt(spark):
    rows = [(i, toxic_prose(i) if i % 3 == 0 else prose(i, 80), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))


@pytest.mark.parametrize(
    "changed",
    [str, str.upper, " ".join, ".".join, lambda w: w[:4] + "x" + w[4:], lambda w: w + "ish", lambda w: w[:3] + "*" + w[3:]],
    ids=["plain", "capitals", "spaced", "dotted", "letter put in", "ending", "star put in"],
)
def test_changed_insults_are_found(learnt, changed):
    toxic = learnt.score([toxic_prose(i, changed) for i in range(1000, 1040)])
    clean = learnt.score([prose(i, 84) for i in range(1000, 1040)])
    assert (clean < 0.5).mean() >= 0.95
    assert (toxic > 0.5).mean() >= 0.9


def test_kernel_counts_common_subsequences():
    """Values for one sentence and two landmarks, from all places of five letters."""

    def counts(text):
        out = {}
        for at in combinations(range(len(text)), 5):
            span = at[-1] - at[0]
            if span <= 6:
                key = "".join(text[i] for i in at)
                out[key] = out.get(key, 0) + toxicity.DECAY ** (span - 4)
        return out

    words, text = ["blorgface", "grubnose"], "a blo rgfaxce of grubnosy "
    got, number = toxicity.Landmarks(words).nearest([text], 9)
    sentence = counts(text.replace("\n", " "))
    for word, value in zip(words, got[0]):
        own = counts(f" {word} ")
        want = sum(v * sentence.get(k, 0) for k, v in own.items()) / np.sqrt(sum(v * v for v in own.values()))
        assert value == pytest.approx(want, rel=1e-4)
    assert number.tolist() == [0]


def test_texts_in_any_company_score_the_same(learnt):
    texts = [toxic_prose(1), "", prose(5, 400), "!!! ???", "x" * 1000, toxic_prose(2), "a blorg", "face", "", "snivel wit\n"]
    assert np.allclose(learnt.score(texts), [learnt.score([t])[0] for t in texts], atol=1e-5)


def test_odd_rows_get_a_score(odd_docs, labels, learnt):
    scores = toxicity.score(odd_docs, learnt).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.score(odd_docs.limit(0), learnt).count() == 0
    one_class = toxicity.train(odd_docs, labels)
    assert {r.score for r in toxicity.score(odd_docs, one_class).collect()} == {0.5}


def test_held_out_toxicity(spark, data_dir):
    rows = toxicity.toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out")
    both = rows.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").toPandas()
    toxic = both.toxic == 1
    assert both[toxic].predicted.mean() > 0.8
    assert both[~toxic].predicted.mean() < 0.02
