"""Toxicity scores from a weighted lexicon.

Texts are folded first: accents, look-alike letters and digits that stand for
letters give plain lower-case Latin. One Aho-Corasick automaton then finds all
lexicon words and exception phrases; an exception hides the words inside it.
The summed weights, over the length of the text, give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows a lexicon is learned from, at most.
TRAIN_ROWS = 20_000
LEXICON_WORDS = 5_000
MIN_DOCUMENTS = 8
MIN_LOG_ODDS = 2.5
# Longer words are in no lexicon.
MAX_LETTERS = 40
# Harmless phrases that hold insulting words; more are learned.
EXCEPTIONS = ("trash can", "trash bag", "trash collection", "class clown", "clown fish",
              "sore loser", "pond scum")
# Cyrillic and Greek letters that look like Latin ones, and the Latin letters.
LOOKALIKES = str.maketrans("авеикмнорстухіјѕԁɡαεικνορτυχ", "abeukmhopctyxijsdgaeikvoptux")
DIGITS = str.maketrans("013457@$!|", "oieastasil")
CODED = re.compile(r"[013457@$!|]+")
LETTER = re.compile(r"[^\W\d_]")
WORD = re.compile(r"[^\W_]+")


def fold(text: str | None) -> str:
    """Plain lower-case form of a text; null is empty. Digits and signs count
    as letters only where a letter follows in the same word."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text).translate(LOOKALIKES)
        text = "".join(c for c in text if not unicodedata.combining(c)) if not text.isascii() else text
    return CODED.sub(lambda m: m[0].translate(DIGITS) if LETTER.match(text, m.end()) else m[0], text)


def in_training(doc_id) -> F.Column:
    """Four fifths of the labelled rows, by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0


@dataclass
class ToxicityModel:
    """Word weights and the logistic curve that turns features into a score."""

    weights: dict[str, float]
    coefficients: list[float]
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for word, weight in {**self.weights, **{fold(e): 0.0 for e in self.exceptions}}.items():
            machine.add_word(word, (len(word), weight))
        machine.make_automaton()
        return machine

    def features(self, texts: pd.Series) -> np.ndarray:
        """Per text: 1, matched weight, and matched weight per hundred words."""
        machine, rows = self._machine(), []
        for text in map(fold, texts):
            total, found = 0.0, []
            if self.weights:
                for end, (size, weight) in machine.iter(text):
                    start = end + 1 - size
                    if not (start and text[start - 1].isalpha()) and not text[end + 1:end + 2].isalpha():
                        found.append((start, -size, weight))
            # Of whole words and phrases that overlap, the first and longest counts.
            after = 0
            for start, minus, weight in sorted(found):
                if start >= after:
                    total, after = total + weight, start - minus
            words = 1 + text.count(" ") + text.count("\n")
            rows.append((1.0, np.log1p(total), np.log1p(100 * total / words)))
        return np.array(rows).reshape(-1, 3)

    def _machine(self) -> ahocorasick.Automaton:
        if "_built" not in self.__dict__:
            self._built = self.automaton()
        return self._built

    def score(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(texts) @ np.array(self.coefficients)))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_built"}


def _fit_curve(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
    return w.tolist()


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon weights, exceptions and the curve from labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); other values and nulls are left
    out. At most ``TRAIN_ROWS`` of them are used, the same ones each time.
    Without labelled documents of both kinds every text scores 0. The lexicon
    holds at most ``LEXICON_WORDS`` words, each of at most ``MAX_LETTERS`` letters,
    from at least ``MIN_DOCUMENTS`` toxic documents and with log odds above
    ``MIN_LOG_ODDS``. An exception is a lexicon word with the word beside it, where
    at least ``MIN_DOCUMENTS`` clean documents have the pair and toxic ones don't
    have it more often.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    train = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            counts = Counter((w, t) for text, t in zip(pdf["text"], pdf["toxic"])
                             for w in {"", *WORD.findall(fold(text))} if len(w) <= MAX_LETTERS)
            yield pd.DataFrame([(w, n * t, n * (1 - t)) for (w, t), n in counts.items()],
                               columns=["word", "toxic", "clean"])

    found = train.mapInPandas(words, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    top = (found.where(f"toxic >= {MIN_DOCUMENTS} or word = ''")
           .orderBy((F.col("word") == "").desc(), (F.col("toxic") / (F.col("clean") + 1)).desc(), "word")
           .limit(LEXICON_WORDS + 1).toPandas())
    if top.empty or top["word"][0] or not top["toxic"][0] or not top["clean"][0]:
        return ToxicityModel({}, [-50.0, 0.0, 0.0])
    toxic, clean = top.loc[0, ["toxic", "clean"]].astype(float)
    odds = np.log((top["toxic"] + 0.5) / toxic) - np.log((top["clean"] + 0.5) / clean)
    keep = (odds > MIN_LOG_ODDS) & (top["word"] != "")
    weights = dict(zip(top["word"][keep], odds[keep].astype(float)))

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            counts = Counter()
            for text, t in zip(pdf["text"], pdf["toxic"]):
                words = fold(text).split(" ")
                counts.update((p, t) for p in {f"{a} {b}" for a, b in zip(words, words[1:]) if a in weights or b in weights})
            yield pd.DataFrame([(p, n * t, n * (1 - t)) for (p, t), n in counts.items()],
                               columns=["phrase", "toxic", "clean"])

    harmless = (train.mapInPandas(pairs, "phrase string, toxic long, clean long").groupBy("phrase")
                .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                .where((F.col("clean") >= MIN_DOCUMENTS) & (F.col("toxic") / toxic <= F.col("clean") / clean))
                .orderBy(F.desc("clean"), "phrase").limit(LEXICON_WORDS).toPandas())
    model = ToxicityModel(weights, [0.0, 0.0, 0.0], (*EXCEPTIONS, *harmless["phrase"]))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            x = model.features(pdf["text"])
            yield pd.DataFrame({"a": x[:, 1], "b": x[:, 2], "toxic": pdf["toxic"].to_numpy()})

    known = train.mapInPandas(features, "a double, b double, toxic double").toPandas()
    x = np.column_stack([np.ones(len(known)), known["a"], known["b"]])
    model.coefficients = _fit_curve(x, known["toxic"].to_numpy())
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every document.

    The score depends on the text alone; null counts as empty.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            score = model.score(pdf["text"])
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "score": score,
                                "predicted": (score >= 0.5).astype("int32")})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents whose text is predicted toxic."""
    @F.pandas_udf("boolean")
    def toxic(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(text) >= 0.5)

    return docs.where(~toxic("text"))
