"""Toxicity of texts whose words may be disguised.

Writers hide words behind look-alike symbols (``1d10t``), spaces (``i d i o t``) and repeated
letters (``idiooot``). Such spellings are read as a noisy channel: every symbol becomes a lattice
of the letters it may stand for, each gap between single letters a choice between a word boundary
and nothing, and the Viterbi algorithm takes the path that a character model of the corpus finds
likeliest. Words without such signs have a single path and stay as they are.
The restored text is then scored by word evidence learnt from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.char_models import CLASSES, CharModel, gram_counts, letter_classes
from tillwise.llm.language import held_out
from tillwise.llm.texts import code_points, span_hashes, text_blocks, word_spans

#: Letters that a symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Log probability that a symbol inside a word is noise and stands for no letter.
NOISE = -9.0
_SYMBOLS = re.escape("".join(LOOKALIKES))
_SIGN = rf"(?:[^\W\d_]|[{_SYMBOLS}])"
_SPACED = re.compile(rf"(?<![^\W_]){_SIGN}([ .*_\-]){_SIGN}(?:\1{_SIGN})+(?![^\W_])")
_DISGUISED = re.compile(rf"(?:[^\W\d_]|[{_SYMBOLS}])*(?:[^\W\d_][{_SYMBOLS}]|[{_SYMBOLS}][^\W\d_]|([^\W\d_])\1\1)"
                        rf"(?:[^\W\d_]|[{_SYMBOLS}])*")
_DECORATION = re.compile(r"^([!$+|(])\1+|([!$+|(])\2*$")

#: Most labelled texts from which word evidence is learnt.
FIT_ROWS = 20_000
BUCKETS = 1 << 18
PREFIXES = (4, 5, 6, 7, 8)
#: Labelled texts that a feature must outweigh before it counts as evidence.
CAUTION = 3.0
WORDS_JUDGED = 3
#: Characters scored at once; more take more memory and save no time.
SCORED_CHARS = 250_000


class Restorer:
    """Reads disguised words with the character model of a corpus."""

    def __init__(self, model: CharModel) -> None:
        self.model, self.letters = model, model.table
        self.known: dict[str, str] = {}
        self.ahead: dict[int, list[float]] = {}

    def _next(self, last: int) -> list[float]:
        """Log probability of each class after the three classes packed in ``last``."""
        if last not in self.ahead:
            if len(self.ahead) > 20_000:
                self.ahead.clear()
            packed = np.arange(CLASSES, dtype=np.uint32) + np.uint32(last * CLASSES)
            # What stands before the first letter is unknown, so the first two are judged by less.
            known = last >= CLASSES
            self.ahead[last] = (self.model.log_probability(packed) if known else self.model.lower[packed])[:, 0].tolist()
        return self.ahead[last]

    def word(self, word: str) -> str:
        """The likeliest reading of one disguised word."""
        if word not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[word] = self._decode(word)
        return self.known[word]

    def _decode(self, word: str, spaced: bool = False) -> str:
        """The likeliest reading; between the signs of a ``spaced`` run, words may end."""
        core = _DECORATION.sub("", word).lower()
        if not any(map(str.isalpha, core)):
            return word
        # The best path for each three last classes: its log probability, and its text as a chain of pieces.
        paths = {0: (0.0, None)}
        for run in re.finditer(r"(.)\1*", core, re.S):
            symbol, repeats = run[1], len(run[0])
            if symbol in LOOKALIKES:
                options = [(letter * min(repeats, 2), 0.0) for letter in LOOKALIKES[symbol]] + [("", NOISE)]
            elif repeats > 2:
                options = [(symbol, 0.0), (symbol * 2, 0.0)]
            else:
                options = [(run[0], 0.0)]
            if spaced:
                options += [(" ".join(letters), cost) for letters, cost in options if len(letters) == 2]
                if run.start():
                    options += [(" " + letters, cost) for letters, cost in options]
            ahead: dict[int, tuple[float, tuple | None]] = {}
            for start, (score, text) in paths.items():
                for letters, cost in options:
                    last, total = start, score + cost
                    for letter in letters:
                        kind = int(self.letters[min(ord(letter), 0xFFFF)])
                        total += self._next(last)[kind]
                        last = (last * CLASSES + kind) % CLASSES ** 3
                    if total > ahead.get(last, (-np.inf,))[0]:
                        ahead[last] = total, (text, letters)
            paths = ahead
        text = max((score + self._next(last)[0], last, text) for last, (score, text) in paths.items())[2]
        pieces = []
        while text:
            text, letters = text
            pieces.append(letters)
        return "".join(reversed(pieces))

    def text(self, text: str) -> str:
        """The text with its disguised words restored."""
        text = _SPACED.sub(lambda m: self._decode(m[0][::2], True) if any(map(str.isalpha, m[0])) else m[0], text)
        return _DISGUISED.sub(lambda m: self.word(m[0]), text)

    def suspects(self, texts: list[str]) -> np.ndarray:
        """Which texts have any sign of disguise, found on whole arrays."""
        flat, offsets = code_points(texts)
        small = np.minimum(flat, 0xFFFF)
        letter = self.letters[small] > 0
        symbol = np.zeros(0x10000, dtype=bool)
        symbol[[ord(c) for c in LOOKALIKES]] = True
        symbol = symbol[small]
        sign = np.zeros(len(flat) + 1, dtype=bool)
        sign[1:-1] = (letter[1:] & symbol[:-1]) | (symbol[1:] & letter[:-1])
        sign[2:-1] |= letter[2:] & (flat[2:] == flat[1:-1]) & (flat[1:-1] == flat[:-2])
        solid = letter | ((flat >= 48) & (flat <= 57))
        alone = (letter | symbol) & ~np.concatenate([[False], solid[:-1]]) & ~np.concatenate([solid[1:], [False]])
        sign[4:-1] |= alone[4:] & alone[2:-2] & alone[:-4] & (letter[4:] | letter[2:-2] | letter[:-4])
        return np.add.reduceat(sign[:-1], offsets[:-1], dtype=np.int64) > 0

    def texts(self, texts: list[str]) -> list[str]:
        return [self.text(t) if odd else t for t, odd in zip(texts, self.suspects(texts))]


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every word its text's number, and its features: beginnings of several lengths, and itself.

    Feature 0 means that the word is shorter than the beginning.
    """
    flat, offsets = code_points([t.lower() for t in texts])
    starts, ends = word_spans(flat)
    letter = letter_classes()[np.minimum(flat, 0xFFFF)] > 0
    # Marks around a word do not belong to it.
    after = np.concatenate([[0], np.cumsum(letter)])
    some = after[ends] > after[starts]
    places = np.flatnonzero(letter)
    starts, ends = starts[some], ends[some]
    starts, ends = places[after[starts]], places[after[ends] - 1] + 1
    columns = [np.where(ends - starts >= n, span_hashes(flat, starts, np.minimum(starts + n, ends)) % np.uint64(BUCKETS - 1)
                        + np.uint64(1), np.uint64(0)) for n in PREFIXES]
    whole = (span_hashes(flat, starts, ends) >> np.uint64(20)) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return np.searchsorted(offsets, starts, "right") - 1, np.stack([*columns, whole], 1).astype(np.int64)


def _evidence(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Sum of the evidence of the strongest different words of each text."""
    doc, features = _features(texts)
    score = weights[features].sum(1)
    strong = np.flatnonzero(score > 0)
    order = strong[np.lexsort((features[strong, -1], -score[strong], doc[strong]))]
    new = np.concatenate([[True], (np.diff(doc[order]) != 0) | (np.diff(features[order, -1]) != 0)])[:len(order)]
    order = order[new]
    rank = np.arange(len(order)) - np.searchsorted(doc[order], doc[order])
    top = order[rank < WORDS_JUDGED]
    return np.bincount(doc[top], score[top], len(texts))


class ToxicityModel:
    """Restorer, feature weights, and the logistic curve from evidence to probability."""

    def __init__(self, restorer: Restorer | None, weights: np.ndarray, slope: float, shift: float) -> None:
        self.restorer, self.weights, self.slope, self.shift = restorer, weights, slope, shift

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        evidence = _evidence(self.restorer.texts(texts) if self.restorer else texts, self.weights)
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -30, 30)))


def _best_cut(x: np.ndarray, y: np.ndarray) -> float:
    """The value of ``x`` that tells the two labels apart with the fewest errors, in the middle of the widest such gap."""
    values, at = np.unique(x, return_inverse=True)
    ones, zeros = (np.concatenate([[0], np.cumsum(np.bincount(at[y == label], minlength=len(values)))]) for label in (1, 0))
    errors = ones + zeros[-1] - zeros  # with the first i values below the cut
    bounds = np.concatenate([values[:1] - 1, values, values[-1:] + 1])
    best = np.argmax(np.where(errors == errors.min(), np.diff(bounds), -1))
    return float(bounds[best] + bounds[best + 1]) / 2


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a weak pull to 0.

    The curve passes one half where the labels are told apart best. Texts that are labelled toxic for
    reasons that their words don't show would otherwise push that point above many toxic texts.
    """
    scale = max(x.std(), 1e-9)
    a, b = np.stack([x / scale, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ b))
        step = np.linalg.solve((a.T * (p * (1 - p))) @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * b)
        b = b + step
        if abs(step).max() < 1e-6:
            break
    slope = b[0] / scale
    return slope, -slope * _best_cut(x, y) if slope > 0 else b[1]


def fit_toxicity(texts: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``labelled`` (``text``, ``toxic``); the character model counts all of ``texts``.

    Of more labelled texts than ``fit_rows``, about so many are taken by a hash of the text. Three
    quarters of them give the weights of features, the rest the curve. Without texts of both
    labels, every score is the share of toxic labels (0 without any).
    """
    counts = gram_counts(texts.select(F.lit("").alias("label"), "text")).toPandas()
    restorer = Restorer(CharModel(counts)) if len(counts) else None
    labelled = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = max(1, labelled.count() // fit_rows)
    rows = (labelled.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4 * share)).cast("int"))
            .where(F.col("part") < 4).checkpoint(eager=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch, block in text_blocks(batches):
            doc, features = _features(restorer.texts(block))
            toxic = batch.column(1).to_numpy()
            each = np.unique((doc[:, None] * BUCKETS + features).ravel())
            for label in (0, 1):
                seen[label] += np.bincount(each[toxic[each // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])],
                                         ["feature", "clean", "toxic"])

    sizes = rows.where("part > 0").groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    weights = np.zeros(BUCKETS)
    if not {0, 1} <= set(sizes.index):
        toxic = float(sizes.get(1, 0) > 0)
        return ToxicityModel(restorer, weights, 0.0, 30.0 if toxic else -30.0)
    seen = (rows.where("part > 0").select("text", "toxic").coalesce(8).mapInArrow(count, "feature long, clean long, toxic long")
            .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where("toxic > 0").toPandas())  # at most one row per bucket
    rare = min(sizes[0], sizes[1])
    weights[seen["feature"]] = np.log((seen["toxic"] / sizes[1] * rare + CAUTION) / (seen["clean"] / sizes[0] * rare + CAUTION))
    weights[0] = 0
    weigh = F.pandas_udf(lambda s: pd.Series(_evidence(restorer.texts(s.fillna("").tolist()), weights)), "double")
    judged = rows.where("part = 0").select(weigh("text").alias("x"), "toxic").toPandas()
    slope, shift = _curve(judged["x"].to_numpy(), judged["toxic"].to_numpy()) if judged["toxic"].nunique() > 1 else (1.0, -3.0)
    return ToxicityModel(restorer, weights, slope, shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic; null texts are scored as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = text_blocks([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])], chars=SCORED_CHARS)
            yield pd.Series(np.concatenate([model.score(part) for _, part in parts] or [np.empty(0)]))
    return docs.withColumn(name, score(F.col(text)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs, docs.join(labels, "doc_id").where(~held_out("doc_id", 5, 0)))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` whose score stays below ``threshold``, under a model learnt from all ``labels``.

    Documents without a text stay. ``labels`` has ``doc_id`` and ``toxic``.
    """
    model = fit_toxicity(docs, docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id"))
    return score_toxicity(docs.select(F.struct("*").alias("row")), model, "row.text").where(
        F.col("score") < threshold).select("row.*")
