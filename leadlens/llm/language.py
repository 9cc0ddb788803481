"""Language identification by averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.features import BUCKETS, Mapper, batches_of, ngram_table, sampled, scores, softmax
from leadlens.llm.text import blocks

#: Labelled rows on which a model is fitted, about.
SAMPLE_ROWS = 1500
#: Lengths of the subwords, in bytes, and of their embeddings.
SUBWORDS, DIMENSIONS = (2, 3, 4), 16
#: Share of the calibration texts that may fall below the rejection threshold, and its upper
#: limit: a text in two languages scores about a half for either and is not to be rejected.
REJECTED_SHARE, MOST_LEAST = 0.001, 0.4

#: Letters in lower case; what is neither a letter nor part of one separates words.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 0 for b in range(256)], np.uint32)


class LanguageModel(NamedTuple):
    """A fitted model: score of each language per subword, and its calibration."""

    languages: list[str]
    weights: np.ndarray
    temperature: float
    least: float


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model to labelled texts, by stochastic gradient descent on a bounded sample.

    Rows with a null label or text are left out. A fifth of the sample is kept back: it
    sets the temperature that makes scores match accuracy, and the score below which a
    text is rejected. Without labelled rows the model knows no language.
    """
    rows = labelled.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    table, names = ngram_table(sampled(rows, "lang", sample_rows), _LETTERS, SUBWORDS, "lang")
    languages, target = np.unique(names.astype(str), return_inverse=True)
    if not len(table):
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32), 1.0, 0.0)
    held = np.arange(len(table)) % 5 == 4
    train = np.flatnonzero(~held)
    start = np.random.default_rng(1)
    embeddings = start.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = start.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    steps = list(batches_of(len(train), 64, 12))
    for i, rows_ in enumerate(steps):
        x, y = table[train[rows_]], target[train[rows_]]
        rate = 1 - i / len(steps)
        hidden = x @ embeddings
        error = softmax(hidden @ output).astype(np.float32)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = error @ output.T
        output -= rate * hidden.T @ error
        used = np.flatnonzero(x.any(axis=0))
        embeddings[used] -= 200 * rate * x[:, used].T @ back
    weights = np.vstack([embeddings @ output, np.zeros((1, len(languages)), np.float32)])
    if held.any():
        raw, truth = table[held] @ weights[:-1], target[held]
        loss = lambda t: -np.log(softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
        least = float(np.quantile(softmax(raw / temperature).max(axis=1), REJECTED_SHARE))
    else:
        temperature, least = 1.0, 0.0
    return LanguageModel([str(x) for x in languages], weights, temperature, min(MOST_LEAST, least))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of each whole text from the text alone.

    Returns a row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` (calibrated
    probability, 0 to 1) and ``rejected`` (no language fits well enough). A null text or one
    without letters is ``und`` with score 0 and rejected, as is any text if the model
    knows no language.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_identifier(model), "doc_id long, lang_pred string, score double, rejected boolean")


def _identifier(model: LanguageModel) -> Mapper:
    names = np.array([*model.languages, "und"], object)

    def identify(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                mean, count = scores(block, model.weights, _LETTERS, SUBWORDS)
                # Bytes over 127 are letters in most texts; where no plain letter stands beside them, look closer.
                plain = np.add.reduceat(np.append((_LETTERS[block.data] - 97 < 26).astype(np.int64), 0), np.minimum(block.bounds[:-1], len(block.data)))
                unsure = np.flatnonzero((np.diff(block.bounds) == 0) | (plain == 0))
                lettered = np.ones(len(block), bool)
                lettered[unsure] = [any(map(str.isalpha, t or "")) for t in pc.take(block.rows.column("text"), pa.array(unsure)).to_pylist()]
                known = lettered & (len(model.languages) > 0)
                chance = softmax(mean / model.temperature) if model.languages else np.zeros((len(block), 1))
                best = np.where(known, chance.argmax(axis=1), len(model.languages))
                score = np.where(known, chance.max(axis=1), 0.0).clip(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(~known | (score < model.least))], ["doc_id", "lang_pred", "score", "rejected"]
                )

    return identify


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents that are not rejected, with all their columns; see :func:`identify_languages`."""
    identify = _identifier(model)

    def keep(batches):
        for batch in batches:
            for block in blocks(batch, text_col):
                ids = pa.array(range(len(block)), pa.int64())
                texts = pa.RecordBatch.from_arrays([ids, block.rows.column(text_col)], ["doc_id", "text"])
                rejected = pa.concat_arrays([r.column("rejected") for r in identify([texts])])
                yield block.rows.filter(pc.invert(rejected))

    return docs.mapInArrow(keep, docs.schema)
