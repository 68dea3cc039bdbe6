"""Language of a text from its character n-grams.

A sparse multinomial logistic regression over TF-IDF weights, trained with
follow-the-regularised-leader and elastic-net penalties.  Its scores are then calibrated with
one temperature, chosen on documents that the weights were not trained on.

Document frequencies come from every labelled document; the weights are trained on a bounded
sample (``PER_LANGUAGE`` documents of each language).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ngrams import (Features, best_temperature, document_counts, fit_ftrl, softmax,
                               training_rows)

FEATURES = Features(orders=(1, 2, 3), bits=16)
PER_LANGUAGE = 800
UNKNOWN = "und"


class LanguageModel:
    """Weights per feature and language; ``languages`` may be empty."""

    def __init__(self, languages: list[str], table: np.ndarray, temperature: float):
        self.languages, self.table, self.temperature = languages, table, temperature

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One row per text: the calibrated probability of each language."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, end, grams, edges in FEATURES.blocks(texts):
            total, count = np.zeros((end - first, len(self.languages))), np.zeros(end - first)
            for g, n in zip(grams, FEATURES.orders):
                last = np.maximum(edges[1:] - n + 1, edges[:-1])
                for c in range(len(self.languages)):
                    sums = np.concatenate([[0.0], np.cumsum(self.table[g, c], dtype=np.float64)])
                    last = np.minimum(last, len(g))
                    total[:, c] += sums[last] - sums[np.minimum(edges[:-1], len(g))]
                count += np.maximum(last - edges[:-1], 0)
            out[first:end] = softmax(total / np.maximum(count, 1)[:, None] / self.temperature)
        return out


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows of ``docs`` that have a text and a language.

    ``id_col`` only decides which documents are sampled for training.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    spread = (document_counts(known, FEATURES, text_col, lang_col).groupBy("feature")
              .agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(FEATURES.size)
    frequency[spread["feature"].to_numpy(int)] = spread["n"].to_numpy(float)
    total = max(known.count(), 1)
    idf = np.log((1 + total) / (1 + frequency)) + 1
    sample = training_rows(known, FEATURES, text_col, F.col(lang_col), F.col(id_col),
                           PER_LANGUAGE)
    languages = sorted({label for label, _, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((FEATURES.size, 0)), 1.0)
    rows = [(languages.index(label), ids, n / max(n.sum(), 1))
            for label, ids, n in sample]
    checked, trained = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    weights = fit_ftrl(trained, FEATURES.size, len(languages), scale=idf, rate=20.0, l1=1e-3,
                       l2=1e-3, passes=4)
    logits = np.array([(v * idf[ids]) @ weights[ids] for _, ids, v in checked])
    temperature = best_temperature(logits, np.array([t for t, _, _ in checked]))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), temperature)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel,
                      text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from whole texts.

    A text that is null or has no letter gets ``und`` with score 0, as does every text when the
    model has learned no language.  All columns of ``docs`` are kept.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            p = model.probabilities(texts)
            best = p.argmax(axis=1)
            blank = np.array([t is None for t in texts], bool)
            names = np.array(model.languages, object)[best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string(), mask=blank),
                 pa.array(p.max(axis=1), mask=blank)],
                [*batch.schema.names[:-1], "lang_pred", "lang_score"])

    out = ["lang_pred", "lang_score"]
    kept = docs.drop(*out)
    if model.languages:
        text = F.when(has_letter(F.col(text_col)), F.col(text_col)).alias("__scored")
        schema = kept.schema.add("lang_pred", "string").add("lang_score", "double")
        kept = kept.select("*", text).mapInArrow(predict, schema)
    else:
        kept = kept.withColumns({"lang_pred": F.lit(None).cast("string"),
                                 "lang_score": F.lit(None).cast("double")})
    return kept.withColumns({"lang_pred": F.coalesce("lang_pred", F.lit(UNKNOWN)),
                             "lang_score": F.coalesce("lang_score", F.lit(0.0))})
