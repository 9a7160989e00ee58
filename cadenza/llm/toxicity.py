"""Toxicity of texts, by a support vector machine with a subsequence string kernel.

Two words are alike if they share many subsequences of four letters.  The letters need not stand
next to each other, but every letter skipped costs a constant factor, so an insult with
characters inserted, dropped or spelled apart stays close to the plain one.  Accents, case and
symbols are ignored, and single letters in a row are read as one word.

Training takes a bounded sample of labelled texts.  The words of their sentences inherit the label,
each with the share of the sentences of either label that hold it.  The kernel is
approximated with Nyström landmarks: words that stand out in toxic sentences, and frequent ones of
clean sentences.  The machine found is a weighted sum of kernels with the landmarks, and that is a sum over subsequences, so
it is kept as one table with a weight for each subsequence.  Judging a word then takes the same time however many landmarks there are.

A text is judged by its two most toxic words, as a single one may be chance.  A logistic curve,
fitted to sampled texts that the machine didn't learn from, turns this into a probability.  Toxic texts take part in
the fit a second time with a letter inserted in each word, so that the curve leaves room for disguised insults.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from heapq import nlargest
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.corpus import map_texts, read_documents
from cadenza.sources.tables import checkpoint_root, table_path

#: Texts of either label that training reads at most, and the share of them that only the curve is fitted to.
SAMPLE, CURVE_SHARE = 3000, 4
#: Landmarks, and words that the machine is trained on, at most.
LANDMARKS, VOCABULARY = 600, 20_000
#: Letters from the first to the last of a subsequence at most, and the factor for each one skipped.
SPAN, DECAY = 7, 0.4
#: How much more an error on a word of clean sentences costs, and the weight of all errors against a wide margin.
CLEAN_COST, COST = 3.0, 3.0
THRESHOLD = 0.3

#: Letters are numbered from 1 to 30; 0 stands between words, and 31 is skipped.
LETTERS, SKIPPED = 32, 31
GAPS = [(*inner, last) for last in range(3, SPAN) for inner in combinations(range(1, last), 2)]
SENTENCE = re.compile(r"[.!?\n]+")
APART = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


@cache
def alphabet() -> np.ndarray:
    """The number of each character: a to z with or without accents, other letters by their code, no symbols or digits."""
    found = np.full(0x110000, SKIPPED, np.uint8)
    for code in range(0x10000):
        c = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if c.isspace():
            found[code] = 0
        elif "a" <= c <= "z":
            found[code] = ord(c) - ord("a") + 1
        elif c.isalpha():
            found[code] = 27 + code % 4
    return found


def words(text: str) -> list[str]:
    """Words as they are spelled; single characters in a row count as one word."""
    return APART.sub(lambda m: m[0].replace(" ", ""), text.lower()).split()


def disguised(text: str) -> str:
    """The text with a letter inserted in the middle of each word."""
    return " ".join(w[: (len(w) + 1) // 2] + "e" + w[(len(w) + 1) // 2 :] for w in words(text))


def letters(some: list[str]) -> np.ndarray:
    """The letters of all words in one row, with a 0 before each word and at the end."""
    joined = " ".join(["", *some, ""])
    numbers = alphabet()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    return numbers[numbers != SKIPPED].astype(np.int32)


def subsequences(row: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: the subsequences of all words, the words they are in, and their weight.

    The 0 on either side belongs to a word, so its start and its end count too.
    """
    starts = np.flatnonzero(row == 0)
    word = np.cumsum(row == 0) - 1
    ends = np.append(starts[1:], len(row) - 1)[word]
    places = np.arange(len(row))
    for gaps in GAPS:
        at = places[places + gaps[-1] <= ends]
        found = row[at]
        for gap in gaps:
            found = found * LETTERS + row[at + gap]
        yield found, word[at], DECAY ** (gaps[-1] - len(gaps))


def lengths(row: np.ndarray) -> np.ndarray:
    """The length of each word's vector of subsequences."""
    n = np.count_nonzero(row == 0)
    squares = sum(weight**2 * np.bincount(word, minlength=n) for _, word, weight in subsequences(row))
    return np.sqrt(np.maximum(squares, 1e-9))[: n - 1]


@dataclass
class Model:
    """Weight of each subsequence, the machine's threshold, and slope and height of the logistic curve."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(LETTERS**4, np.float32))
    bias: float = -1.0
    slope: float = 0.0
    height: float = -20.0

    def judge(self, some: list[str]) -> np.ndarray:
        """Positive for toxic words."""
        row = letters(some)
        sums = np.zeros(len(some) + 1)
        for found, word, weight in subsequences(row):
            sums += weight * np.bincount(word, self.weights[found], minlength=len(sums))
        return sums[:-1] / lengths(row) + self.bias

    def strengths(self, texts: list[str]) -> np.ndarray:
        """The mean of the two most toxic words of each text; -1 stands for a missing word."""
        split = [words(t) for t in texts]
        different = list({w for some in split for w in some})
        known: dict[str, float] = {}
        for i in range(0, len(different), 1 << 14):
            some = different[i : i + (1 << 14)]
            known.update(zip(some, self.judge(some).tolist()))
        return np.array([sum(nlargest(2, [-1.0, -1.0, *map(known.__getitem__, some)])) / 2 for some in split])

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.strengths(texts) + self.height, -30, 30)))


def machine(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias.

    Every example stands for both labels, with its own cost for an error on either.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    found = np.zeros(x.shape[1])
    for _ in range(30):
        f = x @ found
        up, down = np.where(f < 1, toxic, 0), np.where(f > -1, clean, 0)
        some = np.flatnonzero(up + down)
        curve = (x[some] * (up + down)[some, None].astype(x.dtype)).T @ x[some] + np.eye(len(found))
        step = np.linalg.solve(curve, x.T @ (up - down)) - found
        found = found + step
        if np.abs(step).max() < 1e-4:
            break
    return found


def fit_words(found: list[str], toxic: np.ndarray, clean: np.ndarray, one: float) -> Model:
    """Train on words, with the shares of toxic and of clean sentences that hold them; ``one`` is the share of a single toxic sentence."""
    standing_out = np.argsort(-(toxic - clean) / np.sqrt(toxic + clean + 2 * one), kind="stable")[: LANDMARKS // 2]
    chosen = np.unique(np.concatenate([standing_out, np.argsort(-clean, kind="stable")[: LANDMARKS // 2]]))
    row = letters([found[i] for i in chosen])
    parts = [(f, w, np.full(len(f), weight)) for f, w, weight in subsequences(row)]
    codes, at, weight = (np.concatenate(p) for p in zip(*parts))
    at, inside = np.minimum(at, len(chosen) - 1), at < len(chosen)
    used, place = np.unique(codes[inside], return_inverse=True)
    marks = np.zeros((len(used), len(chosen)), np.float32)
    np.add.at(marks, (place, at[inside]), (weight[inside] / lengths(row)[at[inside]]).astype(np.float32))

    # Kernels of all words with the landmarks, then Nyström's map from them to vectors.
    row = letters(found)
    size = lengths(row)
    kernels = np.zeros((len(found), len(chosen)), np.float32)
    for codes, at, weight in subsequences(row):
        place = np.minimum(np.searchsorted(used, codes), len(used) - 1)
        hit = np.flatnonzero((used[place] == codes) & (at < len(found)))
        for i in range(0, len(hit), 1 << 14):
            h = hit[i : i + (1 << 14)]
            np.add.at(kernels, at[h], marks[place[h]] * (weight / size[at[h]])[:, None].astype(np.float32))
    values, directions = np.linalg.eigh((marks.T @ marks).astype(float) + 1e-2 * np.eye(len(chosen)))
    to_vectors = (directions / np.sqrt(values)) @ directions.T
    share = COST * len(found) / (toxic.sum() + clean.sum())
    weights = machine(kernels @ to_vectors.astype(np.float32), share * toxic, share * (CLEAN_COST * clean + one / 30))
    model = Model(bias=float(weights[-1]))
    model.weights[used] = marks @ (to_vectors @ weights[:-1])
    return model


def fit_curve(strength: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and height of a logistic curve; ``share`` is that of toxic texts outside the sample.

    Either label is taken as slightly uncertain, so that the curve stays finite where strengths part the labels.
    """
    n = [np.sum(~toxic), np.sum(toxic)]
    aim = np.where(toxic, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    weight = np.where(toxic, share / max(n[1], 1), (1 - share) / max(n[0], 1)) * len(toxic)
    x = np.stack([strength, np.ones_like(strength)], 1)
    found = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (weight * (p - aim)) + 1e-3 * found
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        found = found - step * min(1, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def train(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Model:
    """Learn from the texts of ``df`` that ``labels`` marks with 0 or 1.

    At most ``sample`` texts of either label are read, chosen by a hash of their key.  Null keys and labels are ignored, and the
    highest of several labels counts.  Without texts of both labels every text gets a score near 0.
    """
    checkpoint_root(df.sparkSession)
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg((F.max(label) > 0).alias("__toxic"))
    total = dict(known.groupBy("__toxic").count().collect())
    chosen = [known.where(F.col("__toxic") == kind).orderBy(F.xxhash64(key), key).limit(sample) for kind in (True, False)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # bounded by the sample
    texts = df.select(key, text).join(chosen, key).select(
        F.col(text), "__toxic", (F.pmod(F.xxhash64(key, F.lit(1)), F.lit(CURVE_SHARE)) == 0).alias("__curve")
    ).checkpoint()

    def sentences(some: list[str]) -> list[pa.Array]:
        return [pa.array([[list({*words(s)}) for s in SENTENCE.split(t) if s.strip()] for t in some], pa.list_(pa.list_(pa.string())))]

    split = map_texts(texts.where("not __curve"), text, sentences, "sentences array<array<string>>")
    split = split.select("__toxic", F.explode("sentences").alias("words"))
    n = dict(split.groupBy("__toxic").count().collect())
    if len(n) < 2:
        return Model()
    counts = [F.count(F.when(F.col("__toxic") == kind, 1)).alias(name) for kind, name in ((True, "toxic"), (False, "clean"))]
    counts = split.select("__toxic", F.explode("words").alias("word")).where(F.length("word") <= 64).groupBy("word").agg(*counts)
    often = F.col("toxic") / n[True] + F.col("clean") / n[False]
    found = counts.orderBy(often.desc(), "word").limit(VOCABULARY).collect()
    model = fit_words([r.word for r in found], *(np.array([r[kind] for r in found]) / n[kind == "toxic"] for kind in ("toxic", "clean")), 1 / n[True])

    def both(some: list[str]) -> list[pa.Array]:
        return [pa.array(model.strengths(t), pa.float64()) for t in (some, list(map(disguised, some)))]

    rows = map_texts(texts.where("__curve"), text, both, "plain double, other double").collect()  # two numbers for each text of the sample
    strength = [(r.plain, r["__toxic"]) for r in rows] + [(r.other, True) for r in rows if r["__toxic"]]
    if len({toxic for _, toxic in strength}) == 2:
        model.slope, model.height = fit_curve(*map(np.array, zip(*strength)), total[True] / sum(total.values()))
    else:
        model.slope, model.height = 4.0, 0.0
    return model


def score(df: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Replace texts by the probability that they are toxic.

    A null text counts as empty, and empty texts get the lowest score.  Repeated rows get equal scores.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # of a fixed size
    return map_texts(df, text, lambda some: [pa.array(shared.value.scores(some), pa.float64())], f"{out} double")


def held_out(key: str | Column) -> Column:
    """A quarter of all keys, which nothing is learned from."""
    name = (F.col(key) if isinstance(key, str) else key).cast("string")
    return F.coalesce(F.crc32(name) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = read_documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out("doc_id"))
    found = score(docs, train(docs, labels))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
