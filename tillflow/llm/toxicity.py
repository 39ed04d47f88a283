"""Score texts for toxicity with a string-kernel support vector machine.

Two words are alike if they share many subsequences of three letters, the more
so the fewer letters lie between them. An insult therefore stays recognisable
with letters inserted, dropped or exchanged, and new forms resemble known ones.
The kernel is evaluated only against a set of landmark words taken from the
labelled texts (the Nyström method): a text is described by its most similar
word for each landmark, and a linear machine is trained on these similarities.
"""

from __future__ import annotations

import re
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.word_memory import ENTRY_CHARACTERS
from tillflow.session import materialize, new_run_folder

# The machine is fitted on at most this many labelled texts, chosen by a hash of their ids.
TRAINING_TEXTS = 20_000
LANDMARKS = 128
SUBSET_LETTERS = 12  # for landmarks of more different letters there is no table of letter subsets
DECAY = 0.6
# Similarities below this say nothing about a word and count as 0.
LEAST_SIMILARITY = 0.5

WINDOW = 24  # letters compared at once; longer words are compared window by window
WIDTHS = (2, 6, 8, 10, 12, 16, WINDOW)  # words are compared in groups of similar length
MEMO_CHARACTERS = 20_000_000  # of the words held, with ENTRY_CHARACTERS for each
TEXTS_AT_ONCE = 1000

# A similarity is also given to the machine in this power, which only words
# that are nearly the same keep.
SHARPNESS = 16

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_SPACED_OUT = re.compile(r"(?<!\S)(?:\w\s){3,}\w(?!\S)")


def words_of(text: str) -> set[str]:
    """The distinct lower-cased words of a text; letters set apart by single spaces also make up a word."""
    text = text.lower()
    words = set(text.split())
    words.update("".join(run.split()) for run in _SPACED_OUT.findall(text))
    return words


def _codes(words: list[str], width: int) -> np.ndarray:
    """Code points of each word, padded with zeros."""
    padded = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _gaps(width: int) -> np.ndarray:
    """[i, k]: the decay for going on from letter k to a later letter i."""
    i, k = np.indices((width, width))
    return np.where(i > k, DECAY ** (i - k - 1.0), 0).astype(np.float32)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Weighted common subsequences of three letters of the words in ``a`` and ``b``, row by row.

    ``b`` may be a single row. Every letter of both words that a subsequence
    reaches over costs a factor of ``DECAY``.
    """
    # Letters come first and words last, so each step is one large matrix product.
    first, second = np.ascontiguousarray(a.T)[:, None, :], np.ascontiguousarray(b.T)[None, :, :]
    same = ((first == second) & (first != 0)).astype(np.float32) * np.float32(DECAY**2)
    before_a, before_b = _gaps(a.shape[1]), _gaps(b.shape[1])
    ending = same
    for _ in range(2):
        reached = (before_a @ ending.reshape(len(ending), -1)).reshape(ending.shape)
        ending = same * (before_b @ reached)
    return ending.sum(axis=(0, 1), dtype=np.float64)


def _letter_bits(codes: np.ndarray) -> np.ndarray:
    bits = np.where(codes, np.uint64(1) << (codes.astype(np.uint64) % np.uint64(64)), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


class Landmarks:
    """Similarity of words to a fixed list of words, between 0 and 1."""

    def __init__(self, words: list[str]):
        self.words = [w[:WINDOW] for w in words]
        self.codes = [_codes([w], len(w)) for w in self.words]
        self.norms = [subsequence_kernel(c, c)[0] for c in self.codes]
        self.possible = [self._possible(k) for k in range(len(self.words))]
        self.held = 0
        self.plain: set[str] = set()
        self.marked: dict[str, dict[int, float]] = {}  # few landmarks are similar to a word

    def _possible(self, k: int) -> np.ndarray | None:
        """For each subset of a landmark's letters, whether a word that has only those can be similar enough.

        A similarity is at most the root of the landmark's share of subsequences
        that use only letters of the word. None if there are too many subsets.
        """
        codes, letters = self.codes[k], np.unique(self.codes[k])
        if len(letters) > SUBSET_LETTERS:
            return None
        has = np.arange(2 ** len(letters))[:, None] >> np.searchsorted(letters, codes) & 1
        return np.sqrt(subsequence_kernel(np.where(has, codes, 0), codes) / self.norms[k]) >= LEAST_SIMILARITY

    def _near(self, k: int, bits: np.ndarray) -> np.ndarray:
        """Positions of the words whose letters allow them to be similar to a landmark."""
        if self.possible[k] is None:
            return np.arange(len(bits))
        letters = np.unique(self.codes[k]).astype(np.uint64)
        subset = np.zeros(len(bits), np.int64)
        for place, letter in enumerate(letters):
            subset |= (bits >> (letter % np.uint64(64)) & np.uint64(1)).astype(np.int64) << place
        return np.flatnonzero(self.possible[k][subset])

    def _learn(self, words: list[str]) -> None:
        """Compare words that were not seen before with all landmarks."""
        self.held += sum(map(len, words)) + ENTRY_CHARACTERS * len(words)
        owners, windows = [], []
        for word in words:
            letters = _EDGES.sub("", word)
            for start in range(0, max(1, len(letters) - WINDOW // 2), WINDOW // 2):
                owners.append(word)
                windows.append(letters[start : start + WINDOW])
        sizes = np.array([len(w) for w in windows])
        for shorter, width in zip(WIDTHS, WIDTHS[1:]):
            some = np.flatnonzero((sizes > shorter) & (sizes <= width))
            if len(some):
                self._compare([owners[k] for k in some], _codes([windows[k] for k in some], width))
        self.plain.update(w for w in words if w not in self.marked)

    def _compare(self, owners: list[str], codes: np.ndarray) -> None:
        """Note the similarities of words, given as codes of one width, that reach the least one."""
        bits = _letter_bits(codes)
        norms = np.zeros(len(codes))
        for k, landmark in enumerate(self.codes):
            near = self._near(k, bits)
            for start in range(0, len(near), 4096):
                some = near[start : start + 4096]
                shared = subsequence_kernel(codes[some], landmark)
                some, shared = some[shared > 0], shared[shared > 0]
                unknown = some[norms[some] == 0]
                norms[unknown] = subsequence_kernel(codes[unknown], codes[unknown])
                similar = shared / np.sqrt(norms[some] * self.norms[k])
                for at in np.flatnonzero(similar >= LEAST_SIMILARITY):
                    found = self.marked.setdefault(owners[some[at]], {})
                    found[k] = max(found.get(k, 0.0), float(similar[at]))

    def forget(self) -> None:
        """Give back the memory of all words seen."""
        self.held = 0
        self.plain.clear()
        self.marked.clear()

    def features(self, texts: list[str]) -> np.ndarray:
        """For each text its highest similarity to each landmark."""
        found = np.zeros((len(texts), len(self.words)))
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            bags = [words_of(t) for t in texts[start : start + TEXTS_AT_ONCE]]
            if self.held > MEMO_CHARACTERS:  # before looking for new words, so that none of these texts' words is missed
                self.forget()
            if new := list(set().union(*bags) - self.plain - self.marked.keys()):
                self._learn(new)
            for k, bag in enumerate(bags, start):
                for word in bag & self.marked.keys():
                    for landmark, similar in self.marked[word].items():
                        found[k, landmark] = max(found[k, landmark], similar)
        return found


class ToxicityModel(NamedTuple):
    """Landmark words with a weight each, and the line that turns a margin into log-odds."""

    words: tuple[str, ...]
    weights: tuple[float, ...]
    slope: float
    offset: float


_loaded: dict[tuple[str, ...], Landmarks] = {}


def _landmarks(words: tuple[str, ...]) -> Landmarks:
    if words not in _loaded:
        _loaded.clear()  # one model at a time keeps the worker's memory bounded
        _loaded[words] = Landmarks(list(words))
    return _loaded[words]


def _texts(column: pa.Array) -> list[str]:
    return [t.as_py() or "" for t in column]


def _described(words: tuple[str, ...], texts: pa.Array) -> Iterator[np.ndarray]:
    """The features of some texts after the other, so that only those are held as Python strings."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield _sharpened(_landmarks(words).features(_texts(texts.slice(start, TEXTS_AT_ONCE))))


def _similarities(words: tuple[str, ...]):
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def similarities(texts: pa.Array) -> pa.Array:
        return pa.array([row for rows in _described(words, texts) for row in rows], pa.list_(pa.float64()))

    return similarities


def choose_landmarks(labelled: DataFrame, count: int = LANDMARKS) -> tuple[str, ...]:
    """Words that stand in far more of the toxic texts than of the others, the most telling first.

    ``labelled`` has the columns ``text`` and ``toxic`` (0 or 1). Of a word longer
    than ``WINDOW`` letters its first window is taken, as words are compared by windows.
    """
    first_window = lambda w: F.substring(F.regexp_replace(w, r"^[\W_]+|[\W_]+$", ""), 1, WINDOW)
    words = F.array_distinct(F.transform(F.split(F.lower("text"), r"\s+"), first_window))
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    in_toxic, in_clean = (F.col(c) / F.lit(max(1, n or 0)) for c, n in zip(("toxic_texts", "clean_texts"), totals))
    rows = (
        labelled.select("toxic", F.explode(words).alias("word"))
        .filter(F.length("word") >= 3)
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic_texts"), F.sum(1 - F.col("toxic")).alias("clean_texts"))
        .filter((F.col("toxic_texts") >= 2) & (in_toxic > 5 * in_clean))
        .orderBy((in_toxic - in_clean).desc(), "word")
        .limit(count)
        .collect()
    )
    return tuple(r.word for r in rows)


def train_toxicity(texts: DataFrame, id_column: str, text_column: str, labels: DataFrame, label_column: str) -> ToxicityModel:
    """Fit the machine on labelled texts.

    ``labels`` has the same id column and 0/1 labels; rows without one are left
    out. With no toxic or no clean text to learn from, every text gets the
    score 0. The ids only join labels to texts and choose the sample.
    """
    scratch = new_run_folder(texts.sparkSession, "toxicity")
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).filter("id IS NOT NULL AND toxic IN (0, 1)")
    sample = materialize(known.orderBy(F.xxhash64("id"), "id", "toxic").limit(TRAINING_TEXTS), f"{scratch}/labels")
    labelled = materialize(
        texts.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).join(F.broadcast(sample), "id"),
        f"{scratch}/texts",
    )
    words = choose_landmarks(labelled)
    if not words or labelled.select("toxic").distinct().count() < 2:
        return ToxicityModel((), (), 0.0, -100.0)

    # Insults are often disguised, so toxic texts are learned a second time with
    # a mark put into their words, and some others for comparison.
    disguised = F.regexp_replace("text", r"(?<!\w)(\w\w\w?)(\w)", "$1*$2")
    compared = (F.col("toxic") == 1) | (F.crc32(F.col("text").cast("binary")) % 8 == 0)
    shown = labelled.select("id", "toxic", "text").union(labelled.filter(compared).select("id", "toxic", disguised.alias("text")))
    similar = _similarities(words)("text")
    features = materialize(
        shown.repartition("id", "text").select(F.col("toxic").cast("double").alias("label"), similar.alias("similar")), f"{scratch}/features"
    )
    # Similarities are weighed by the inverse root of the landmarks' own, so
    # that landmarks which resemble each other don't count twice.
    whitening = _whitening(words)
    ready = materialize(features.select("label", _weighted("similar", whitening).alias("weighted")), f"{scratch}/weighted")
    ready = ready.select("label", array_to_vector("weighted").alias("features"))
    machine = LinearSVC(maxIter=80, regParam=1e-3, standardization=False).fit(ready)
    weights = whitening.T @ machine.coefficients.toArray()

    margin = _weighted("similar", weights[None, :])
    line = LogisticRegression(maxIter=50, regParam=1e-4).fit(features.select("label", array_to_vector(margin).alias("features")))
    return ToxicityModel(words, tuple(map(float, weights)), float(line.coefficients[0]), float(line.intercept))


def _weighted(values: str, matrix: np.ndarray) -> Column:
    """The product of a matrix and an array column."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def product(column: pa.Array) -> pa.Array:
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return pa.array(list(rows @ matrix.T), pa.list_(pa.float64()))

    return product(F.col(values))


def _sharpened(similarities: np.ndarray) -> np.ndarray:
    return np.concatenate([similarities, similarities**SHARPNESS], axis=-1)


def _whitening(words: tuple[str, ...]) -> np.ndarray:
    """The inverse root of the landmarks' similarity matrix, for the plain and for the sharpened similarities."""
    codes = _codes(list(words), WINDOW)
    kernel = np.array([subsequence_kernel(codes, codes[k : k + 1]) for k in range(len(words))])
    scale = np.sqrt(np.diag(kernel))
    whole = np.zeros((2 * len(words), 2 * len(words)))
    for part, power in enumerate((1, SHARPNESS)):
        values, vectors = np.linalg.eigh((kernel / scale / scale[:, None]) ** power)
        at = slice(part * len(words), (part + 1) * len(words))
        whole[at, at] = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.1))) @ vectors.T
    return whole


def toxicity_score(model: ToxicityModel):
    """A column function from a text to its score between 0 and 1; NULL counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.array(model.weights)
        try:
            for texts in batches:
                margin = np.zeros(len(texts))
                if model.words and len(texts):
                    margin = np.concatenate([rows @ weights for rows in _described(model.words, texts)])
                yield pa.array(1 / (1 + np.exp(-(model.slope * margin + model.offset))), pa.float64())
        finally:
            # Spark keeps its Python processes for other work, which needs the memory.
            if model.words:
                _landmarks(model.words).forget()

    return score


def is_held_out(document: Column) -> Column:
    """A fifth of all ids, kept out of training to measure accuracy on."""
    return F.coalesce(F.crc32(document.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(documents: DataFrame, id_column: str, text_column: str, labels: DataFrame, label_column: str) -> DataFrame:
    """Train on the labelled documents that aren't held out, then score every whole text.

    Returns one row per input row, repeated rows included: the id, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of 0.5). Only texts enter a score.
    """
    model = train_toxicity(documents, id_column, text_column, labels.filter(~is_held_out(F.col(id_column))), label_column)
    scored = documents.select(
        F.col(id_column).alias(id_column), is_held_out(F.col(id_column)).alias("held_out"), toxicity_score(model)(F.col(text_column)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
