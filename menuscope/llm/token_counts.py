"""Exact token counts of texts and of all their prefixes.

A text is encoded once. From the encoding comes a table over its prefixes: entry k is
the entry before it plus the bytes of token k, so it says where the first k tokens
end. Looking a budget up in the table gives the longest text that fits; looking a
position up gives the tokens up to there. Only the last, possibly cut word of a
prefix is encoded anew, because merges never cross from one word into the next.

Defined cases: a NULL text counts as empty; repeated rows are counted one by one.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
END_TOKEN = 50256
MAX_TOKENS = 1024
# How this vocabulary's tokenizer splits text into words before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space too long for the tokenizer's own way of splitting.
_LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class Vocabulary:
    """A byte-level BPE vocabulary read from a file of ranks. The string
    ``<|endoftext|>`` is one token wherever it stands in a text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {"<|endoftext|>": END_TOKEN}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._one_word = tiktoken.Encoding("one word", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._special = set(special)
        self._sizes = np.zeros(END_TOKEN + 1, dtype=np.int64)
        for token, rank in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._sizes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _LONG_GAP.finditer(text):
            # All of the run is one word but for its last character, which goes with what follows.
            last = run.end() == len(text) or any(text.startswith(s, run.end()) for s in self._special)
            end = run.end() if last else run.end() - 1
            parts += [self._words(text[at : run.start()]), self._one_word.encode_ordinary(text[run.start() : end])]
            at = end
        return np.concatenate([np.asarray(p, dtype=np.int32) for p in [*parts, self._words(text[at:])]])

    def _words(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special=self._special)

    def prefixes(self, text: str) -> PrefixCounts:
        return PrefixCounts(self, text)

    def ends(self, tokens: np.ndarray) -> np.ndarray:
        return np.cumsum(self._sizes[tokens])


class PrefixCounts:
    """Token counts of every prefix of one text."""

    def __init__(self, vocabulary: Vocabulary, text: str):
        self._vocabulary, self._bytes = vocabulary, text.encode()
        self.ends = vocabulary.ends(vocabulary.encode(text))

    def __len__(self) -> int:
        return len(self.ends)

    def count(self, n_chars: int) -> int:
        """Tokens of the first ``n_chars`` characters, encoded by themselves."""
        cut = len(self._bytes.decode()[:n_chars].encode())
        word = self._word_before(cut)
        known = int(np.searchsorted(self.ends, word, side="right"))
        return known + len(self._vocabulary.encode(self._bytes[word:cut].decode()))

    def fit(self, max_tokens: int) -> int:
        """Bytes of the longest run of whole characters in the first ``max_tokens`` tokens."""
        if max_tokens >= len(self.ends):
            return len(self._bytes)
        end = int(self.ends[max_tokens - 1]) if max_tokens > 0 else 0
        while end and self._bytes[end] & 0xC0 == 0x80:
            end -= 1
        return end

    def _word_before(self, cut: int) -> int:
        """The last place before ``cut`` where a word begins whatever follows: one space
        between two visible ASCII characters."""
        at = cut
        while (at := self._bytes.rfind(b" ", 1, at)) > 0:
            if at + 1 < cut and 32 < self._bytes[at - 1] < 127 and 32 < self._bytes[at + 1] < 127:
                if self._bytes.rfind(b"<|endoftext|>", max(0, at - 13), at + 13) < 0:
                    return at
        return 0


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per process."""
    return Vocabulary(path)


def default_vocabulary() -> str:
    """Path of the vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_counts(docs: DataFrame, path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, fit_bytes`` per row: the text's size, its exact token
    count, and how many of its bytes fit in ``max_tokens`` tokens."""

    def count(batches):
        words = vocabulary(path)
        for batch in batches:
            tables = [words.prefixes(t or "") for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": [int(t.ends[-1]) if len(t) else 0 for t in tables],
                    "n_tokens": [len(t) for t in tables],
                    "fit_bytes": [t.fit(max_tokens) for t in tables],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_bytes long, n_tokens long, fit_bytes long")


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), default_vocabulary())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"), "fit_bytes")
