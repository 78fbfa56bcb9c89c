"""Text quality by compression.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. Text compresses better with the dictionary it resembles, and
the difference of the two compressed sizes, as a share of their sum, tells how
good it is. How far the text shrinks without a dictionary is weighed beside it,
since endless repetition resembles neither. A logistic curve, fitted to labelled
documents that are in neither, turns both into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work_tables import first_of_each

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 110 << 10
PENALTY = 0.01


def blocks_of(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


@dataclass
class QualityModel:
    """Dictionaries of bad and good text, and the curve that turns differences into scores."""

    dictionaries: list[bytes]
    slopes: tuple[float, ...] = (0.0, 0.0, 0.0)
    offset: float = 0.0
    level: int = 3

    def measures(self, texts: list[str]) -> np.ndarray:
        """For each text, how much smaller the good dictionary makes it than the bad one, and how far it shrinks without.

        Too little is as odd as too much, so the square of the latter counts as well.
        The first counts less for short texts, where it is mostly chance. Blocks are compressed one by one, or a long text would be its own dictionary.
        """
        packers = []
        for data in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_AUTO)
            dictionary.precompute_compress(self.level)
            packers.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        packers.append(zstandard.ZstdCompressor(self.level, write_content_size=False))
        sizes = np.zeros((len(texts), 4))
        for row, text in enumerate(texts):
            for block in blocks_of(text):
                sizes[row] += *(len(packer.compress(block)) for packer in packers), len(block)
        bad, good, alone, plain = np.maximum(sizes, 1).T
        shrunk = np.log(alone / plain)
        return np.stack([(bad - good) / (bad + good) * np.sqrt(plain / (plain + 200)), shrunk, shrunk**2], axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.measures(texts) @ np.array(self.slopes) + self.offset)))


def fit_curve(x: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[tuple[float, ...], float]:
    """Slopes and offset of a logistic regression on the columns of ``x``, by Newton's method.

    ``PENALTY`` keeps the slopes finite where the labels can be told apart
    without a mistake, so that few texts score almost 0 or 1.
    """
    middle, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    features = np.concatenate([(x - middle) / scale, np.ones((len(x), 1))], axis=1)
    weights = np.zeros(features.shape[1])
    penalty = np.array([PENALTY] * x.shape[1] + [1e-3])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (good - chance) - penalty * weights
        weights += np.linalg.solve((features.T * (chance * (1 - chance))) @ features + np.diag(penalty), slope)
    slopes = weights[:-1] / scale
    return tuple(map(float, slopes)), float(weights[-1] - slopes @ middle)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_label: int = 1500,
) -> QualityModel:
    """Learn from documents that ``labels`` marks 0 or 1.

    At most ``per_label`` documents of each label are used, picked by a hash
    of their ids. Every other one goes into the dictionaries; the rest fit the
    curve. Rows without a label or a text are left out,
    and of rows that repeat an id, one text counts. If a label has too few
    documents to learn from, every text scores the same.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good IN (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    picked = first_of_each(marked.join(texts.select("id"), "id", "left_semi").distinct(), "good", [F.xxhash64("id"), F.asc("id")], per_label)
    picked = picked.withColumnRenamed("rank", "nth")
    rows = texts.join(F.broadcast(picked), "id").groupBy("id", "good", "nth").agg(F.min("text").alias("text")).toPandas().sort_values(["good", "nth"])
    learned, held = rows[rows.nth % 2 == 1], rows[rows.nth % 2 == 0]
    model = QualityModel([build_dictionary(learned[learned.good == k].text.tolist()) for k in (0, 1)])
    good = held.good.to_numpy()
    if 0 < good.sum() < len(good):
        model.slopes, model.offset = fit_curve(model.measures(held.text.tolist()), good)
    return model


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary with the most useful parts of the texts; of few texts, it is the texts themselves."""
    samples = [block for text in texts for block in blocks_of(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"no text."


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; higher means likelier good.

    Returns the rows of ``docs`` as a struct ``doc`` with ``score``. An empty
    text or a null shrinks not at all and shows no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.fillna("").tolist()), dtype="float64")

    return docs.select(F.struct("*").alias("doc"), score(text_col).alias("score"))
