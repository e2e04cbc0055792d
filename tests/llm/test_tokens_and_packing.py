"""Token counts against the tokenizer library, and packing against its inputs."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from menuscope.llm import packing, token_counts
from menuscope.llm.token_counts import END_TOKEN, default_vocabulary, vocabulary


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_the_library(spark, odd_docs, library, store_tables):
    docs = odd_docs.select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(30, "a<|endoftext|> b\n\n\n c  d's"), (31, "日本語 ñ \u00a0x\u2003y 12३4")], "doc_id long, text string"))
    got = token_counts.token_report(spark, store_tables(documents=docs)).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)


@pytest.mark.parametrize("gap", [" ", "\t", "\n", " \n"])
@pytest.mark.parametrize("after", ["a b", "", "<|endoftext|>x"])
def test_very_long_white_space(library, gap, after):
    text = "b" + gap * (2_000_000 // len(gap)) + after
    got = vocabulary(default_vocabulary()).encode(text)
    assert got.tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=" \n\tabcdeé's1.!日<|>", max_size=60), st.integers(0, 60), st.integers(0, 30))
def test_every_prefix_is_counted_exactly(text, n_chars, budget):
    words = vocabulary(default_vocabulary())
    table = words.prefixes(text)
    assert table.count(n_chars) == len(words.encode(text[:n_chars]))
    fits = text.encode()[: table.fit(budget)].decode()
    assert len(words.encode(fits)) <= budget or not fits


def test_best_fit_fills_and_shrinks():
    sizes = [700, 600, 300, 400, 5, 5, 1024, 100]
    bins = packing.best_fit(sizes, (128, 512, 1024))
    assert sorted(i for _, items in bins for i in items) == list(range(len(sizes)))
    for length, items in bins:
        used = sum(sizes[i] for i in items)
        assert length == min(n for n in (128, 512, 1024) if n >= used)
    assert packing.best_fit([]) == []


def test_packed_sequences_hold_every_document(spark, odd_docs):
    docs = odd_docs.where("doc_id is not null")
    rows = packing.pack(docs, default_vocabulary()).collect()
    pieces = []
    for r in rows:
        assert r.n_tokens == len(r.tokens) <= r.length and r.length in packing.LENGTHS
        for doc_id, a, b, offset in zip(r.doc_ids, r.starts, [*r.starts[1:], r.n_tokens], r.doc_offsets):
            pieces.append((doc_id, offset, r.tokens[a:b]))
    words = vocabulary(default_vocabulary())
    want = Counter()
    for r in docs.collect():
        tokens = np.append(words.encode(r.text or ""), END_TOKEN)
        want.update((r.doc_id, i, tuple(tokens[i : i + 4096].tolist())) for i in range(0, len(tokens), 4096))
    assert Counter((d, i, tuple(t)) for d, i, t in pieces) == want
    assert packing.pack(docs.limit(0), default_vocabulary()).count() == 0
