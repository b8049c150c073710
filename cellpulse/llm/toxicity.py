"""Toxicity of whole texts, scored window by window by a recurrent network.

A word enters the network as how much more often toxic training texts hold it,
and how much more often they hold its runs of four characters.  So unseen forms
of a known word still count.
"""

import math
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .recurrent import GatedRecurrent
from .words import Memo, alphanumeric_words

#: Texts with at least this score are rejected.
TOXIC_FROM = 0.3


def character_runs(word: bytes) -> set[bytes]:
    """Runs of four bytes of the word with its ends marked; they never equal a word of their own."""
    marked = b"<" + word + b">"
    return {b"#" + marked[i : i + 4] for i in range(max(1, len(marked) - 3))}


class WordEvidence:
    """What training texts tell about words: per word, its own log odds and those of its character runs."""

    features = 3

    def __init__(self, texts: Iterable[tuple[set[bytes], int]]):
        seen, size = (Counter(), Counter()), [0, 0]
        runs = Memo(character_runs, limit=50_000)
        for words, label in texts:
            size[label] += 1
            seen[label].update(words)
            seen[label].update(set().union(*map(runs.__getitem__, words)))
        self.odds: dict[bytes, tuple[float, float, float]] = {}
        for key in seen[0].keys() | seen[1].keys():
            n = seen[0][key], seen[1][key]
            if sum(n) > 1:
                self.odds[key] = log_odds(*n, size), log_odds(n[0] - (n[0] > 0), n[1], size), log_odds(n[0], n[1] - (n[1] > 0), size)

    def forget_parts(self) -> None:
        """Keep only what new texts need."""
        for key, odds in self.odds.items():
            self.odds[key] = odds[:1]

    def vector(self, word: bytes, left_out: int | None = None) -> tuple[float, float, float]:
        """Evidence of a word; ``left_out`` is the label of a text that holds it and is not to count."""
        part, unknown, odds = 0 if left_out is None else left_out + 1, (0.0, 0.0, 0.0), self.odds.get
        runs = [odds(run, unknown)[part] for run in character_runs(word)]
        return odds(word, unknown)[part], max(runs), sum(runs) / len(runs)


def log_odds(n0: int, n1: int, size: list[int]) -> float:
    """Smoothed log odds of label 1 given a key that ``n0`` and ``n1`` texts of the labels hold; few texts count less."""
    spare = 1 / (sum(size) or 1)
    return min(1.0, (n0 + n1) / 4) * math.log((n1 / (size[1] or 1) + spare) / (n0 / (size[0] or 1) + spare))


def windows_of(n_words: int, size: int, step: int) -> np.ndarray:
    """Starts of overlapping windows that cover all words; one window at least."""
    return np.arange(0, max(1, n_words - size + step), step)


class ToxicityModel:
    """Scores a text by its most toxic window of ``size`` words; neighbours start ``step`` words apart.

    ``odds`` are those of label 1 among all texts.  The network learns from as
    many toxic windows as others, so its answer is moved by them at the end.
    """

    def __init__(self, rows: Iterable[tuple[str | None, int]], odds: float = 1.0, size: int = 64, step: int = 48):
        self.size, self.step = size, step
        once: dict[bytes, bytes] = {}
        read = [([once.setdefault(word, word) for word in alphanumeric_words(text)], int(label)) for text, label in rows]
        self.evidence = WordEvidence((set(words), label) for words, label in read)
        self.network = GatedRecurrent(WordEvidence.features)
        if len({label for _, label in read}) == 2:
            telling = [self._telling(words, label) for words, label in read]
            mask = np.array([[t < len(w) for w in telling] for t in range(size)])
            inputs = np.zeros((size, len(telling), WordEvidence.features), np.float32)
            for i, window in enumerate(telling):
                inputs[: len(window), i] = window
            self.network.fit(inputs, mask, np.array([label for _, label in read], np.float32))
            self.network.weights["bias"] += np.float32(math.log(odds))
        self.evidence.forget_parts()

    def packed(self) -> bytes:
        """What the model has learnt."""
        return pickle.dumps((self.evidence.odds, self.network.weights))

    @classmethod
    def unpacked(cls, learnt: bytes) -> "ToxicityModel":
        """The model that ``packed`` gave ``learnt``."""
        model = cls([])
        model.evidence.odds, model.network.weights = pickle.loads(learnt)
        return model

    def _telling(self, words: list[bytes], label: int) -> np.ndarray:
        """The vectors of the window with the most evidence, as if this text had not been counted."""
        known = {word: self.evidence.vector(word, label) for word in set(words)}
        vectors = np.array([known[word] for word in words], np.float32).reshape(-1, WordEvidence.features)
        total = np.concatenate([[0], np.cumsum(np.maximum(vectors[:, 0], 0) + np.maximum(vectors[:, 1], 0))])
        starts = windows_of(len(words), self.size, self.step)
        best = starts[np.argmax(total[np.minimum(starts + self.size, len(words))] - total[starts])]
        return vectors[best : best + self.size]

    def scorer(self):
        """A function from texts to their scores; it remembers vectors of words for a while."""
        vectors = Memo(lambda word: np.array(self.evidence.vector(word), np.float32).tobytes())

        def score(texts: Iterable[str | None], block: int = 4096) -> np.ndarray:
            owners, windows = [], []
            best = np.zeros(len(texts))

            def flush() -> None:
                longest = max(map(len, windows))
                inputs = np.zeros((longest, len(windows), WordEvidence.features), np.float32)
                lengths = np.array([len(w) for w in windows])
                for i, window in enumerate(windows):
                    inputs[: len(window), i] = window
                np.maximum.at(best, owners, self.network.scores(inputs, np.arange(longest)[:, None] < lengths))
                owners.clear()
                windows.clear()

            for i, text in enumerate(texts):
                words = alphanumeric_words(text)
                known = np.frombuffer(b"".join(map(vectors.__getitem__, words)), np.float32).reshape(-1, WordEvidence.features)
                for start in windows_of(len(words), self.size, self.step):
                    owners.append(i)
                    windows.append(known[start : start + self.size] if words else np.zeros((1, WordEvidence.features), np.float32))
                    if len(windows) >= block:
                        flush()
            if windows:
                flush()
            return best

        return score


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def trained_model(docs: DataFrame, labels: DataFrame, most_rows: int = 2500) -> bytes:
    """A packed model of ``labels.toxic``, learnt from at most ``most_rows`` texts of either label.

    Which rows are taken depends on a hash of their ids alone.  Held-out rows and
    rows without a label are never read.  One task learns, so the texts never
    reach the driver, and a lost executor's work is done again elsewhere.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    seen = {row.toxic: row["count"] for row in usable.groupBy("toxic").count().collect()}
    odds = seen.get(1, 1) / seen.get(0, 1)
    by_hash = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) for label in (0, 1)]
    sample = by_hash[0].union(by_hash[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = [row for batch in batches for row in zip(batch["doc_id"], batch["text"], batch["toxic"], strict=True)]
        ordered = sorted(read, key=lambda row: (row[0], row[1] or ""))
        yield pd.DataFrame({"model": [ToxicityModel(((text, toxic) for _, text, toxic in ordered), odds).packed()]})

    learnt = rows.repartition(1).mapInPandas(learn, "model binary").first()
    return bytes(learnt.model) if learnt else ToxicityModel([]).packed()


def toxicity_score(model: bytes, text: Column) -> Column:
    """The score that a model of ``trained_model`` gives a text column, between 0 and 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = ToxicityModel.unpacked(model).scorer()
        for texts in batches:
            yield pd.Series(scores(texts))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs`` (doc_id, text).

    ``labels`` is (doc_id, toxic).  A null or empty text is scored as one window
    without words.  Without labels of both kinds, the network stays as it began
    and its scores mean nothing.  Repeated rows give a row each.
    """
    model = trained_model(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
