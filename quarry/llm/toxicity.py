"""Toxicity of a text: a linear classifier over character n-grams.

Each n-gram that a text contains counts with its naive Bayes log-count ratio: how much more
often it occurs in toxic than in other documents.  Logistic regression then weighs these
ratios.  The model is fitted on a bounded sample of the labelled documents: the ratios on about
``COUNTED`` toxic documents and as many others, the weights on ``PER_LABEL`` of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.core import stored
from quarry.llm.ngrams import Features, document_counts, fit_ftrl, training_rows

FEATURES = Features(orders=(4, 5), bits=18)
COUNTED = 20_000
PER_LABEL = 3000
SMOOTHING = 1.0


class ToxicityModel:
    """A weight per feature and a bias; most weights are zero."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; each n-gram of a text counts once."""
        total, used = np.full(len(texts), self.bias), self.weights != 0
        for first, _, grams, edges in FEATURES.blocks(texts):
            pairs = []
            for g, n in zip(grams, FEATURES.orders):
                at = np.flatnonzero(used[g])
                owner = np.searchsorted(edges, at, side="right") - 1
                whole = at + n <= edges[owner + 1]
                pairs.append((first + owner[whole]) * FEATURES.size + g[at[whole]])
            pairs = np.unique(np.concatenate(pairs))
            np.add.at(total, pairs // FEATURES.size, self.weights[pairs % FEATURES.size])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   label_col: str = "toxic", per_label: int = COUNTED) -> DataFrame:
    """``docs`` with their label, about ``per_label`` of each label 0 and 1, or all there are.

    The sample is drawn from the short table of labels by a hash of the id, so it is repeatable, and
    its bounded list of ids is sent to where the texts are read.  No text is shuffled.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col)
    sizes = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}
    # with a seed of its own, so that a further sample by the same id does not depend on this one
    draw, chosen = F.pmod(F.xxhash64(F.lit("labelled"), id_col), F.lit(1 << 30)), F.lit(False)
    for label, size in sizes.items():
        share = int(min(1.0, per_label / size) * (1 << 30))
        chosen = chosen | ((F.col(label_col) == label) & (draw < share))
    return docs.drop(label_col).join(F.broadcast(known.where(chosen)), id_col)


def fit_toxicity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from all rows of ``docs`` whose ``label_col`` is 0 or 1; null texts are empty.

    ``docs`` is read several times, so store it if it is costly.  With one label only, or none,
    the model scores every text 0.
    """
    known = docs.where(F.col(label_col).isin(0, 1))
    sizes = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(FEATURES.size), -500.0)
    counts, share = stored(document_counts(known, FEATURES, text_col, label_col), "ngrams"), []
    for label in (0, 1):  # Arrow columns, at most one number per feature
        own = counts.where(F.col("label") == str(label)).select("feature", "n").toArrow()
        n = np.zeros(FEATURES.size)
        n[own["feature"].to_numpy()] = own["n"].to_numpy()
        share.append((n + SMOOTHING) / (sizes[label] + 2 * SMOOTHING))
    ratio = np.log(share[1] / share[0])
    sample = training_rows(known, FEATURES, text_col, F.col(label_col), F.col(id_col), PER_LABEL,
                           counted=False)
    bias = np.int32(FEATURES.size)  # one more feature, always present
    rows = [(int(label), np.append(ids, bias), 1.0) for label, ids, _ in sample]
    weights = fit_ftrl(rows, FEATURES.size + 1, 2, scale=np.append(ratio, 1.0), rate=0.1,
                       l1=2.0, l2=1.0, passes=3)
    weights = weights[:, 1] - weights[:, 0]
    return ToxicityModel(weights[:-1] * ratio, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxic_score`` (0 to 1, higher is likelier), from whole texts.

    Null and empty texts get the score of a text without known n-grams.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)],
                                             [*batch.schema.names[:-1], "toxic_score"])

    kept = docs.drop("toxic_score")
    return kept.select("*", F.col(text_col).alias("__scored")).mapInArrow(
        score, kept.schema.add("toxic_score", "double"))
