"""Grade documents with an ordinal regression learned from rated ones.

One weight per hashed feature gives a document a score; ordered thresholds turn
it into the probability of each grade or better (a cumulative-link model).
Features are the shares of its words, of their shapes (case, digits and marks),
and of words that repeat the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from bazaar.llm import text_hash as th

BITS = 16
#: Rated documents that a model is fitted on, at most; chosen by a hash of their ids.
SAMPLE = 6_000


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, feature, share``: the shares of each text's words that have a feature."""
    owners, found = [], []
    for data, owner in th.blocks(texts):
        starts, [words] = th.word_hashes(th.LOWER[data], th.SPACE)
        kinds = th.KIND[data]
        _, [shapes] = th.word_hashes(kinds[np.r_[True, kinds[1:] != kinds[:-1]]], th.SPACE)
        own = owner[starts]
        again = np.r_[False, (words[1:] == words[:-1]) & (own[1:] == own[:-1])][: len(own)]
        owners += [own, own, own[again]]
        found += [th.slots(words, 0, BITS), th.slots(shapes, 1, BITS), np.zeros(again.sum(), np.int64)]
    keys, counts = np.unique((np.concatenate(owners) << BITS) | np.concatenate(found), return_counts=True) if owners else ([], [])
    text, feature = np.asarray(keys, np.int64) >> BITS, np.asarray(keys, np.int64) & ((1 << BITS) - 1)
    return text, feature, counts * 2 / np.maximum(1, np.bincount(text, counts, len(texts)))[text]


@dataclass
class GradeModel:
    """``P(grade >= k) = sigmoid(weights . x - thresholds[k - 1])``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[bytes]) -> np.ndarray:
        """One row per text: the probabilities of grade 1 or better, 2 or better, and so on."""
        text, feature, share = features(texts)
        scores = np.bincount(text, self.weights[feature] * share, len(texts))
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_grades(texts: list[bytes], grades: np.ndarray, steps: int = 150, rate: float = 0.5, decay: float = 1e-5) -> GradeModel:
    """Maximum likelihood by AdaGrad. Without texts every probability is one half."""
    top = max(1, int(grades.max(initial=1)))
    weights, cuts = np.zeros(1 << BITS), np.arange(top) * 0.1
    if not len(texts):
        return GradeModel(weights, np.zeros(top))
    text, feature, share = features(texts)
    seen_w, seen_c, n = np.full(1 << BITS, 1e-8), np.full(top, 1e-8), len(texts)
    rows = np.arange(n)
    for _ in range(steps):
        score = np.bincount(text, weights[feature] * share, n)
        tail = np.c_[np.ones(n), _sigmoid(score[:, None] - cuts), np.zeros(n)]
        above, beyond = tail[rows, grades], tail[rows, grades + 1]
        slope = (1 - above - beyond) / n
        g = np.bincount(feature, slope[text] * share, 1 << BITS) - decay * weights
        chance = np.maximum(above - beyond, 1e-9) * n
        c = np.bincount(grades, -above * (1 - above) / chance, top + 2)[1 : top + 1]
        c += np.bincount(grades + 1, beyond * (1 - beyond) / chance, top + 2)[1 : top + 1]
        seen_w += g * g
        seen_c += c * c
        weights += rate * g / np.sqrt(seen_w)
        cuts = np.maximum.accumulate(cuts + 0.2 * rate * c / np.sqrt(seen_c) + np.arange(top) * 1e-6)
    return GradeModel(weights, cuts)


def learn_grades(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit on ``ratings(doc_id, grade)``, grades 0, 1, 2, ...; at most ``sample`` of them, null ones left out."""
    rated = ratings.filter("doc_id is not null and grade >= 0").select("doc_id", F.col("grade").cast("int"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    table = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "grade").toArrow()
    return fit_grades(table["text"].cast(pa.binary()).to_pylist(), table["grade"].to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail``, the probabilities of grade 1 or better, 2 or better, ...

    Null texts are graded as empty ones. Columns of those names are replaced.
    """
    docs = docs.drop("expected_grade", "tail")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                tails = model.tails([t or b"" for t in part.column(at).cast(pa.binary()).to_pylist()])
                part = part.append_column("expected_grade", pa.array(tails.sum(axis=1)))
                yield part.append_column("tail", pa.array(list(tails), pa.list_(pa.float64())))

    schema = StructType(list(docs.schema)).add("expected_grade", DoubleType()).add("tail", ArrayType(DoubleType()))
    return docs.mapInArrow(run, schema)


def overall_grade(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from quality and toxic marks: 0 unusable, 1 readable but toxic, 2 good."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))
