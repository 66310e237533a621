"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nothing is known to be clean, so the risk of calling clean text toxic is
estimated as the risk on unlabelled text less the share that its toxic part
explains, and never counted below zero (non-negative positive-unlabelled
learning). Features are words and their first letters, which also catch
inflected forms; those no more frequent in toxic text than elsewhere get no
weight, so a text's length does not sway its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import text_hash as th

BITS = 20
#: Confirmed toxic and unlabelled texts that a model is fitted on, at most; chosen by a hash of their ids.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3_000, 8_000


def presence(texts: list[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``text, feature``: each feature once per text that has it; only ``wanted`` ones if given."""
    keys = [np.zeros(0, np.int64)]
    for data, owner in th.blocks(texts):
        starts, views = th.word_hashes(th.LOWER[data], th.MARKS, firsts=(4, 5, 6))
        for view, hashes in enumerate(views):
            feature = th.slots(hashes, view, BITS)
            own = owner[starts]
            if wanted is not None:
                hit = wanted[feature]
                feature, own = feature[hit], own[hit]
            keys.append(np.unique((own << BITS) | feature))
    keys = np.unique(np.concatenate(keys))
    return keys >> BITS, keys & ((1 << BITS) - 1)


@dataclass
class ToxicModel:
    """A bias and the weights of the features that tell toxic text."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        table = np.zeros(1 << BITS)
        table[self.features] = self.weights
        text, feature = presence(texts, table != 0)
        return _sigmoid(self.bias + np.bincount(text, table[feature], len(texts)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _parts(texts: list[bytes], size: int = 256) -> Iterator[tuple[int, list[bytes]]]:
    """The texts a few at a time, so that their features never fill the memory together."""
    for at in range(0, len(texts), size):
        yield at, texts[at : at + size]


def fit_toxic(
    toxic: list[bytes], unlabelled: list[bytes], prior: float, most: int = 1_500, least: float = 1.8, steps: int = 200, rate: float = 0.1, decay: float = 0.03
) -> ToxicModel:
    """Minimise the non-negative risk; ``prior`` is the share of toxic texts among ``unlabelled``.

    ``most`` features, those best attested as more frequent in toxic texts, get a
    weight. Without toxic or unlabelled texts every score is the prior.
    """
    prior = min(max(prior, 1e-3), 0.999)
    if not toxic or not unlabelled:
        return ToxicModel(float(np.log(prior / (1 - prior))), np.zeros(0, np.int64), np.zeros(0))
    in_toxic, in_all = (sum(np.bincount(presence(part)[1], minlength=1 << BITS) for _, part in _parts(x)) for x in (toxic, unlabelled))
    # texts beyond what three times the general share would give, in standard deviations
    expected = 3 * len(toxic) * (in_all + 0.5) / (len(unlabelled) + 1)
    excess = (in_toxic - expected) / np.sqrt(expected + 1)
    chosen = np.argsort(-excess)[:most]
    chosen = np.sort(chosen[(excess[chosen] > least) & (in_toxic[chosen] > 1)])
    column = np.full(1 << BITS, -1)
    column[chosen] = np.arange(len(chosen))

    def matrix(texts):
        x = np.zeros((len(texts), len(chosen)), np.float32)
        for at, part in _parts(texts):
            text, feature = presence(part, column >= 0)
            x[at + text, column[feature]] = 1
        return x

    xp, xu = matrix(toxic), matrix(unlabelled)
    w, bias = np.zeros(len(chosen), np.float32), 0.0
    moment, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        zp, zu = xp @ w + bias, xu @ w + bias
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        up, uu = _sigmoid(zp) / len(zp), _sigmoid(zu) / len(zu)
        gp, gu = -prior * up, uu  # slopes of the clean part
        if clean_risk < 0:  # step back out of an estimate that can't be
            gp, gu = -gp, -gu
        else:
            gp = gp - prior * _sigmoid(-zp) / len(zp)
        g = np.r_[xp.T @ gp.astype(np.float32) + xu.T @ gu.astype(np.float32) + decay / len(toxic) * w, gp.sum() + gu.sum()]
        moment = 0.9 * moment + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        move = rate * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = (w - move[:-1]).astype(np.float32), bias - move[-1]
    return ToxicModel(float(bias), chosen, w.astype(np.float64))


def learn_toxic(docs: DataFrame, toxic_ids: DataFrame, prior: float) -> ToxicModel:
    """Fit on the texts of ``toxic_ids(doc_id)`` and on unlabelled texts drawn from all of ``docs``."""
    def draw(ids: DataFrame, n: int, toxic: bool) -> DataFrame:
        ids = ids.select("doc_id").filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        return ids.withColumn("toxic", F.lit(toxic))

    chosen = draw(toxic_ids, TOXIC_SAMPLE, True).unionByName(draw(docs, UNLABELLED_SAMPLE, False))
    table = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    texts, marks = table["text"].cast(pa.binary()), table["toxic"]
    return fit_toxic(texts.filter(marks).to_pylist(), texts.filter(pc.invert(marks)).to_pylist(), prior)


def score(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``; null texts are scored as empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                texts = [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(model.scores(texts))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
