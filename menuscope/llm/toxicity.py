"""Toxicity scores from a support vector machine on subsequences of characters.

Two texts are alike when they share short runs of letters, also if other characters
stand between these: the kernel counts common subsequences of five letters, each gap
lowering their weight. An insult therefore keeps most of its likeness when it has a letter
put in or carries another ending. Characters that are neither letters nor white space
don't count at all, nor do the gaps of a word written in single letters.

The machine works on sentences. Each is described by its kernel values with a few
hundred landmark words (Nyström's method), taken from the labelled documents by how much
more often toxic ones hold them. Labels belong to documents, so the machine alternates:
it takes the worst sentences of each toxic document as examples, learns, and chooses
again. The kernel is a sum over subsequences, so what it has learnt folds into one weight
for each of them, and a text is scored in one pass. A document's score is drawn from its
worst sentence and from the mean of all.

The model learns on the driver from at most ``MAX_EXAMPLES`` labelled documents, taken in
the order of a hash of their id, and from at most ``SENTENCES`` sentences of each, those
nearest a landmark. It then scores every document, whole, where it is read.

Defined cases: a NULL or empty text, or one without letters, has one empty sentence;
several labels of one document count as the highest; repeated rows get equal scores; with
no toxic or no clean example every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.sources.tables import read_table

MAX_EXAMPLES = 6_000
SENTENCES = 8
LANDMARKS = 256
THRESHOLD = 0.5
HELD_OUT = 0  # remainder of crc32(doc_id) by 5 that is kept from training
DECAY = 0.5  # weight of a subsequence for each character left out
LONGEST = 200  # characters of a sentence; what is longer counts as several
ROUNDS = 4  # of learning and choosing examples again
WORST = 3  # sentences of a toxic document that serve as examples

_SYMBOLS = 40  # 0: left out, 1: white space, 2-27: a to z, the rest: other letters by code point
_MIX = np.int32(0x01000193)
_LETTERS = 5  # of a counted subsequence
_WEIGHTS = 1 << 22
# Places of the later letters after the first, with at most two characters left out.
PLACES = list(combinations(range(1, _LETTERS + 2), _LETTERS - 1))
_REACH = max(p[-1] for p in PLACES)
_SLICE = 1 << 19


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    table = np.zeros(1 << 16, dtype=np.int32)
    for code in range(len(table)):
        c = chr(code)
        if "a" <= c <= "z":
            table[code] = 2 + code - ord("a")
        elif c.isspace():
            table[code] = 1
        elif c.isalpha():
            table[code] = 28 + code % (_SYMBOLS - 28)
    return table


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts as numbers, where each sentence starts among them, and the
    number of each sentence's text. Every text has a sentence, if an empty one."""
    lowered = [t.lower() for t in texts]
    # Marks after each text keep subsequences from running into the next one.
    code = np.frombuffer("".join(t + "\n" * _REACH for t in lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbol = _symbol_table()[np.minimum(code, 0xFFFF)]
    ends = np.cumsum([len(t) + _REACH for t in lowered])
    text_start = np.r_[0, ends[:-1]]
    after = np.zeros(len(code), dtype=bool)
    after[ends[:, None] - np.arange(1, _REACH + 1)] = True
    symbol[after] = _SYMBOLS
    at = np.arange(len(code))
    first = np.zeros(len(code), dtype=bool)  # whether a sentence starts here
    stop = (code == 46) | (code == 33) | (code == 63)  # . ! ?
    first[1:] = (code[:-1] == 10) | ((symbol[1:] == 1) & stop[:-1])
    first[text_start] = True
    since = at - np.maximum.accumulate(np.where(first, at, 0))
    first |= since % LONGEST == 0
    first[after] = False
    first[text_start] = True
    starts = np.flatnonzero(first)
    # Nothing for what is no letter, one white space for each run, none between single letters.
    kept = symbol > 0
    blank = np.r_[0, symbol[kept]] == 1
    kept[kept] = ~(blank[1:] & blank[:-1])
    blank = np.r_[False, False, symbol[kept] == 1, False, False]
    kept[kept] = ~(blank[:-4] & blank[2:-2] & blank[4:])
    place = np.r_[0, np.cumsum(kept)][starts]
    return symbol[kept], place, np.searchsorted(text_start, starts, side="right") - 1


def subsequences(symbol: np.ndarray) -> Iterator[tuple[slice, np.ndarray, float]]:
    """Every counted subsequence: the places where it starts, its number, its weight."""
    for start in range(0, len(symbol), _SLICE):
        part = symbol[start : start + _SLICE + _REACH]
        n = min(_SLICE, len(part))
        part = np.r_[part, np.zeros(_REACH, dtype=part.dtype)]
        for places in PLACES:
            number = part[:n]
            for p in places:
                number = number * _MIX + part[p : p + n]
            yield slice(start, start + n), (number ^ (number >> 15)) & (_WEIGHTS - 1), DECAY ** (places[-1] - _LETTERS + 1)


def _per_sentence(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums between starts; a sentence without letters gives zero."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[np.r_[starts[1:], len(values)]] - total[starts]


def _weighed(symbol: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each place, the weights of all subsequences that start there."""
    value = np.zeros(len(symbol), dtype=np.float32)
    for where, numbers, weight in subsequences(symbol):
        value[where] += np.float32(weight) * weights[numbers]
    return value


class Landmarks:
    """Words that sentences are compared with, each scaled to length one."""

    def __init__(self, chosen: list[str]):
        cells: dict[int, dict[int, float]] = {}
        for i, word in enumerate(chosen):
            symbol = symbols([f" {word} "])[0][:-_REACH]
            for places, (_, numbers, weight) in zip(PLACES, subsequences(symbol)):
                for number in numbers[: -places[-1]].tolist():
                    cells.setdefault(number, {}).setdefault(i, 0.0)
                    cells[number][i] += weight
        self.numbers = np.array(sorted(cells), dtype=np.int64)
        self.table = np.zeros((len(cells) + 1, len(chosen)), dtype=np.float32)  # the last row is for all others
        for row, number in enumerate(self.numbers):
            self.table[row, list(cells[number])] = list(cells[number].values())
        self.table /= np.maximum(np.sqrt((self.table**2).sum(axis=0)), 1e-9)

    def nearest(self, texts: list[str], most: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text its sentences most like all landmarks together, ``most`` at the
        highest: their kernel with every landmark, and the number of their text."""
        symbol, starts, text = symbols(texts)
        like = _per_sentence(_weighed(symbol, self.folded(np.ones(self.table.shape[1]))), starts)
        order = np.lexsort((-like, text))
        order = order[np.arange(len(text)) - np.searchsorted(text, text) < most]
        place = np.full(len(starts), -1)
        place[order] = np.arange(len(order))
        place = place.repeat(np.diff(np.r_[starts, len(symbol)]))
        row_of = np.full(_WEIGHTS, len(self.numbers), dtype=np.int32)
        row_of[self.numbers] = np.arange(len(self.numbers))
        out = np.zeros((len(order), self.table.shape[1]), dtype=np.float32)
        for where, numbers, weight in subsequences(symbol):
            hit = np.flatnonzero(place[where] >= 0)
            row = row_of[numbers[hit]]
            hit, row = hit[row < len(self.numbers)], row[row < len(self.numbers)]
            for a in range(0, len(hit), 1 << 15):
                sentence = place[where][hit[a : a + (1 << 15)]]
                first = np.flatnonzero(np.r_[True, sentence[1:] != sentence[:-1]])
                out[sentence[first]] += weight * np.add.reduceat(self.table[row[a : a + (1 << 15)]], first)
        return out, text[order]

    def folded(self, share: np.ndarray) -> np.ndarray:
        """One weight for each subsequence, from a weight for each landmark."""
        weights = np.zeros(_WEIGHTS, dtype=np.float32)
        weights[self.numbers] = self.table[:-1] @ share
        return weights


def fit_machine(points: np.ndarray, positive: np.ndarray, penalty: float = 0.03) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, both classes counting
    the same in total. Newton's method; each step solves a system as wide as the points."""
    x = np.c_[points, np.ones(len(points), points.dtype)]
    y = np.where(positive, 1.0, -1.0)
    cost = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    ridge = np.r_[np.full(points.shape[1], penalty), 1e-9]

    def loss(w: np.ndarray) -> float:
        return (cost * np.maximum(0, 1 - y * (x @ w)) ** 2).sum() + (ridge * w * w).sum()

    w = np.zeros(x.shape[1])
    for _ in range(50):
        wrong = y * (x @ w) < 1
        a = x[wrong] * cost[wrong, None].astype(x.dtype)
        goal = np.linalg.solve(a.T @ x[wrong] + np.diag(ridge), a.T @ y[wrong])
        step = 1.0
        while step > 1e-4 and loss(w + step * (goal - w)) > loss(w):
            step /= 2
        if np.abs(goal - w).max() * step < 1e-6 * max(1.0, np.abs(w).max()):
            break
        w = w + step * (goal - w)
    return w


class Model:
    """Weights of all subsequences, and how sentence margins make a document's score."""

    def __init__(self, weights: np.ndarray | None = None, bias: float = 0.0):
        self.weights, self.bias, self.scale = weights, bias, np.zeros(3)

    def facts(self, texts: list[str]) -> np.ndarray:
        """The highest margin of each text, and the mean of the margins above the negative limit."""
        if self.weights is None:
            return np.zeros((len(texts), 2))
        symbol, starts, text = symbols(texts)
        margin = np.clip(_per_sentence(_weighed(symbol, self.weights), starts) + self.bias, -1, 3)
        first = np.searchsorted(text, np.arange(len(texts)))
        sizes = np.diff(np.r_[first, len(text)])
        return np.c_[np.maximum.reduceat(margin, first), np.add.reduceat(margin + 1, first) / sizes]

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.facts(texts) @ self.scale[:2] + self.scale[2], -30, 30)))

    def calibrate(self, facts: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of the label on a document's two facts."""
        x, w = np.c_[facts, np.ones(len(facts))], np.zeros(3)
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - toxic) + 0.01 * w
            w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
        self.scale = w


def learn(landmarks: Landmarks, vectors: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> Model:
    """A model from kernel values of sentences, with the number and label of their document."""
    own = landmarks.table[:-1].T.astype(np.float64)
    value, axis = np.linalg.eigh(own @ own.T)
    used = value > 1e-6 * value[-1]
    root = axis[:, used] / np.sqrt(value[used])
    points = vectors @ root.astype(np.float32)
    # First guess: the sentences of each toxic document that are most like the landmarks.
    margin = vectors.sum(axis=1)
    for _ in range(ROUNDS):
        order = np.lexsort((margin, document))
        last = np.searchsorted(document[order], document[order], side="right") - 1
        worst = np.zeros(len(document), dtype=bool)
        worst[order[last - np.arange(len(order)) < WORST]] = True
        taken = ~toxic | worst
        w = fit_machine(points[taken], toxic[taken])
        margin = points @ w[:-1] + w[-1]
    return Model(landmarks.folded(root @ w[:-1]), float(w[-1]))


def held_out() -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == HELD_OUT, F.lit(False))


def landmark_words(examples: DataFrame, count: int = LANDMARKS) -> list[str]:
    """The words that toxic documents hold more often than clean ones, by document."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,40}+"), F.lit(0))
    held = examples.select("toxic", F.explode(F.array_distinct(words)).alias("word"))
    shares = held.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    sizes = examples.groupBy("toxic").count().collect()
    n = {r.toxic: r["count"] for r in sizes}
    more = F.col("toxic") / max(1, n.get(1, 0)) - 2 * F.col("clean") / max(1, n.get(0, 0))
    return [r.word for r in shares.orderBy(more.desc(), "word").limit(count).collect()]


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Model:
    """A model of ``toxic``, learnt from labelled documents that are not held out."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .where(~held_out())
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    landmarks = Landmarks(landmark_words(examples))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _parts(batch):
                vectors, text = landmarks.nearest(part["text"].tolist(), SENTENCES)
                yield part.iloc[text][["doc_id", "toxic"]].assign(vector=[v.tobytes() for v in vectors])

    if not len(landmarks.numbers):
        return Model()
    rows = examples.mapInPandas(describe, "doc_id long, toxic int, vector binary").toPandas()
    toxic = rows["toxic"].to_numpy() > 0
    if toxic.all() or not toxic.any():
        return Model()
    vectors = np.frombuffer(b"".join(rows["vector"]), dtype=np.float32).reshape(len(rows), -1)
    order = np.lexsort((*vectors.T[:3], rows["doc_id"].to_numpy()))  # the same whatever task was first
    model = learn(landmarks, vectors[order], rows["doc_id"].to_numpy()[order], toxic[order])
    known = _mapped(examples, model.facts, ["toxic"], "highest double, mean double").toPandas()
    model.calibrate(known[["highest", "mean"]].to_numpy(), known["toxic"].to_numpy())
    return model


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A batch in parts of few characters, a longer text by itself."""
    batch = batch.assign(text=batch["text"].fillna(""))
    size = batch["text"].str.len().cumsum() // _SLICE
    for _, part in batch.groupby(size, sort=False):
        yield part


def _mapped(docs: DataFrame, measure, carried: list[str], columns: str) -> DataFrame:
    """``doc_id``, the carried columns and what ``measure`` gives for each text."""
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ["doc_id", *carried])
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _parts(batch):
                found = np.asarray(measure(part["text"].tolist())).reshape(len(part), len(names))
                yield part[["doc_id", *carried]].assign(**dict(zip(names, found.T)))

    return docs.select("doc_id", "text", *carried).mapInPandas(run, f"{kinds}, {columns}")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every document."""
    return _mapped(docs, model.score, [], "score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and predicted label of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
