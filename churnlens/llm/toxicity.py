"""Toxicity of documents from two class-conditional Kneser-Ney models.

One model learns the words of toxic documents, the other those of ordinary
ones, byte by byte. Both back off to the same continuation counts, so that an
expression neither has seen often is judged alike by both. A word's score is
the difference of its two log-likelihoods. A document is judged by all of its
words: by the share that toxic documents use far more often, which also tells
where no single word is an insult, and by its most toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import free_memory, held_out_fold, lower_words, read_table, text_slices, whole_text

#: Longest run of bytes, the predicted one included.
ORDER = 6
_SHARED_ORDER = 1  # up to this order both classes use the same counts
_DISCOUNT = 4.0  # what a class has seen no more often says nothing about it
_TOP_WORDS = 2
_MARKED = 3.0  # log-likelihood ratio from which a word counts as typical of toxic documents


def _positions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` bytes at every byte of the words, as one integer each, and the word's number.

    Words stand between blanks; what lies before a word counts as zeros.
    """
    text = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = text.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(text)
        earlier[back:] = text[:-back]
        earlier[inside < back] = 0
        grams |= earlier << np.uint64(8 * back)
    after_blank = inside > 0  # the first blank is given
    return grams[after_blank], owner[after_blank]


def _suffix(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64((1 << (8 * order)) - 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys if len(table) else np.zeros(len(keys), bool))


def _counts_by_order(grams: np.ndarray, counts: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Kneser-Ney counts: raw at the longest order, below it the number of distinct bytes in front.

    Runs that begin at the start of a word have nothing in front and keep their raw counts.
    """
    tables = {ORDER: _summed(grams, counts)}
    for order in range(ORDER - 1, 0, -1):
        longer, n = tables[order + 1]
        at_start = (longer >> np.uint64(8 * order)) == 0
        tables[order] = _summed(_suffix(longer, order), np.where(at_start, n, 1.0))
    return tables


@dataclass
class LogRatios:
    """Log-probability of a byte under the toxic less that under the ordinary model, for every order."""

    keys: dict[int, np.ndarray]
    ratios: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    backoffs: dict[int, np.ndarray]

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Runs that neither class has seen take the shorter run's ratio and the context's backoff."""
        total = np.zeros(len(grams))
        left = np.arange(len(grams))
        for order in range(ORDER, _SHARED_ORDER, -1):
            own = _suffix(grams[left], order)
            at, seen = _find(self.keys[order], own)
            total[left[seen]] += self.ratios[order][at[seen]]
            left, own = left[~seen], own[~seen]
            at, known = _find(self.contexts[order], own >> np.uint64(8))
            total[left[known]] += self.backoffs[order][at[known]]
        return total


def fit_ratios(toxic: dict[bytes, int], ordinary: dict[bytes, int]) -> LogRatios:
    """Fit both models on word counts and keep the difference of their log-probabilities."""
    classes = []
    for words in (toxic, ordinary):
        grams, owner = _positions(list(words)) if words else (np.empty(0, np.uint64), np.empty(0, np.int64))
        classes.append((grams, np.fromiter(words.values(), float, len(words))[owner]))
    shared = _counts_by_order(*(np.concatenate(x) for x in zip(*classes, strict=True)))
    own = [_counts_by_order(*c) for c in classes]

    # Shared base: every byte is possible.
    keys, n = shared[1]
    base = np.full(256, 0.5)
    base[keys.astype(int)] += n
    base /= base.sum()
    lower_keys = np.arange(256, dtype=np.uint64)
    lower = [base, base]
    out = LogRatios({}, {}, {}, {})
    for order in range(2, ORDER + 1):
        tables = [shared[order]] * 2 if order <= _SHARED_ORDER else [o[order] for o in own]
        keys = np.union1d(tables[0][0], tables[1][0])
        contexts, of_context = np.unique(keys >> np.uint64(8), return_inverse=True)
        below, _ = _find(lower_keys, _suffix(keys, order - 1))
        probabilities, weights = [], []
        for (found, n), shorter in zip(tables, lower, strict=True):
            count = np.zeros(len(keys))
            count[np.searchsorted(keys, found)] = n
            total = np.bincount(of_context, count, len(contexts))
            held_back = np.bincount(of_context, np.minimum(count, _DISCOUNT), len(contexts))
            weight = np.where(total > 0, held_back / np.maximum(total, 1), 1.0)
            seen = np.maximum(count - _DISCOUNT, 0) / np.maximum(total, 1)[of_context]
            probabilities.append(seen + weight[of_context] * shorter[below])
            weights.append(weight)
        out.keys[order], out.contexts[order] = keys, contexts
        out.ratios[order] = np.log(probabilities[0]) - np.log(probabilities[1])
        out.backoffs[order] = np.log(weights[0]) - np.log(weights[1])
        lower_keys, lower = keys, probabilities
    return out


class WordScorer:
    """Log-likelihood ratios of words, remembered from text to text.

    Make one for each task: a worker process outlives its tasks, and would keep the words.
    """

    def __init__(self, ratios: LogRatios, remember: int = 300_000):
        self._ratios = ratios
        self._remember = remember
        self._known: dict[bytes, float] = {}
        self._marked: set[bytes] = set()

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Two columns: the log of the share of marked words, and the mean of the highest scores per byte.

        The share counts every word of the text and is damped for short texts;
        0 stands in for missing words.
        """
        texts_words = [lower_words(t) for t in texts]
        distinct = [set(words) for words in texts_words]
        known, marked = self._known, self._marked
        if len(known) > self._remember:
            known.clear()
            marked.clear()
        new = list(set().union(*distinct).difference(known))
        if new:
            grams, owner = _positions(new)
            sums = np.bincount(owner, self._ratios.of(grams), len(new))
            lengths = np.fromiter(map(len, new), float, len(new)) + 1
            known.update(zip(new, (sums / lengths).tolist(), strict=True))
            marked.update(new[i] for i in np.flatnonzero(sums > _MARKED))
        shares = [(sum(map(marked.__contains__, words)) + 0.2) / (len(words) + 100) for words in texts_words]
        tops = [sum(sorted(map(known.__getitem__, words))[-_TOP_WORDS:]) / _TOP_WORDS for words in distinct]
        return np.stack([np.log(shares), np.array(tops, float)], axis=1) if texts else np.empty((0, 2))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``x`` and an offset, by Newton steps that are halved until they help."""
    design = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(design.shape[1])

    def loss(beta: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * y) * (design @ beta)).sum() + 0.005 * beta @ beta

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta + step
    return beta


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Weights of both document scores and an offset, which turn them into the log-odds of being toxic.

    Where only some toxic documents have words that stand out, a weight on
    these hides the others. So the share of marked words is also tried alone,
    and the curve with fewer errors is kept.
    """
    if not len(x) or y.min() == y.max():
        return 0.0, 4.0, -8.0
    share, offset = _fit_logistic(x[:, :1], y)
    curves = [_fit_logistic(x, y), np.array([share, 0.0, offset])]
    errors = [np.sum((x @ c[:2] + c[2] >= 0) != (y > 0)) for c in curves]
    return tuple(curves[int(np.argmin(errors))].tolist())


def _with_document_scores(docs: DataFrame, model) -> DataFrame:
    """Add ``marked_share`` and ``top_words`` to rows of ``doc_id`` and ``text``, dropping the text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = WordScorer(model.value)
        for rows, texts in text_slices(batches):
            marked_share, top_words = scorer.documents(texts).T
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(marked_share), pa.array(top_words)], names=["doc_id", "marked_share", "top_words"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        score, "doc_id long, marked_share double, top_words double"
    )


@dataclass
class ToxicityModel:
    """Fitted models, and the curve from a document's two scores to a probability."""

    ratios: LogRatios
    curve: tuple[float, float, float]


def sample_labels(labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled ids of each class, picked by a hash of the id."""
    rows = labels.where(F.col(column).isin(0, 1)).select("doc_id", F.col(column).cast("int").alias("label"))
    picks = [rows.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    return picks[0].union(picks[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    Four fifths of them teach the two models their words, the rest fit the
    curve. Words are counted where the documents lie; the distinct words of the
    bounded sample come to the driver.
    """
    picked = sample_labels(labels, "toxic", per_class)
    sample = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(picked), "doc_id")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            own = [lower_words(t) for t in texts]
            of_class = np.repeat(rows.column("label").to_numpy(), list(map(len, own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(of_class, pa.int32()), pa.array([w for words in own for w in words], pa.binary())], names=["label", "word"]
            )

    counted = (
        sample.where(~for_curve)
        .select("label", "text")
        .mapInArrow(count, "label int, word binary")
        .groupBy("label", "word")
        .count()
        .toArrow()
    )
    tables: tuple[dict[bytes, int], dict[bytes, int]] = ({}, {})
    for label, word, n in zip(*(counted.column(c).to_pylist() for c in ("label", "word", "count")), strict=True):
        tables[label][word] = n
    ratios = fit_ratios(tables[1], tables[0])
    del counted, tables
    free_memory()
    model = docs.sparkSession.sparkContext.broadcast(ratios)
    scored = _with_document_scores(sample.where(for_curve), model).join(F.broadcast(picked), "doc_id").toPandas()
    curve = fit_curve(scored[["marked_share", "top_words"]].to_numpy(float), scored["label"].to_numpy(float))
    free_memory()
    return ToxicityModel(ratios, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more toxic) of every document.

    A NULL or empty text has no toxic words; rows with equal ids are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)
    of_share, of_top, offset = model.curve
    odds = F.col("marked_share") * of_share + F.col("top_words") * of_top + offset
    return _with_document_scores(docs, shared).select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity stays below ``most``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)
    *weights, offset = model.curve

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        scorer = WordScorer(shared.value)
        for rows, texts in text_slices(batches):
            score = 1 / (1 + np.exp(-(scorer.documents(texts) @ np.array(weights) + offset)))
            yield rows.filter(pa.array(score < most))
        del scorer
        free_memory()

    return docs.mapInArrow(keep, docs.schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out_fold("doc_id", 0))
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id",
        held_out_fold("doc_id", 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
