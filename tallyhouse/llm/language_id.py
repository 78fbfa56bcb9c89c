"""Language identification with character n-gram models.

One interpolated Kneser-Ney model per language gives the probability of each
character after the two before it. All languages share one sorted array of
n-gram hashes for each length, so a single search serves them all. A text gets
the language with the lowest cross-entropy per character; limits learned from
held-back documents tell texts that fit no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work_tables import first_of_each

from tallyhouse.llm.text_hashing import hash_constants, mix64

ORDER = 3
CHUNK_CHARS = 1 << 19
SPACE = 32
LEAD = ORDER - 1
KEPT = 0.995  # share of a language's own held-back texts that its limit lets pass at least
MISSED = 0.05  # share of texts in an unlearned language that may pass
ALONE = 1.5  # limit where there is no second language to learn it from

_FACTORS = hash_constants(ORDER + 1, 41)


@cache
def folded() -> np.ndarray:
    """For each character, the letter it is read as: lower case, and a space for what is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(k)).isalpha() else SPACE for k in range(0x110000)], np.uint32)


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts, with one space for all else between words, and where each text begins.

    Every text starts with ``LEAD`` spaces, so that none depends on the one before it.
    """
    lead = "\n" * LEAD
    codes = folded()[np.frombuffer((lead + lead.join(texts)).encode("utf-32-le", "replace"), np.uint32)]
    begins = np.cumsum([0, *(len(text) + LEAD for text in texts)])
    kept = codes != SPACE
    kept[1:] |= codes[:-1] != SPACE
    for k in range(LEAD):
        kept[begins[:-1] + k] = True
    places = np.concatenate([[0], np.cumsum(kept)])
    return codes[kept], places[begins]


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """For each character, the hash of the n-gram of ``length`` that ends there."""
    padded = np.concatenate([np.full(ORDER, SPACE, np.uint64), codes.astype(np.uint64)])
    total = np.full(len(codes), length, np.uint64)
    for back in range(length):
        total += padded[ORDER - back : len(padded) - back] * _FACTORS[back]
    return mix64(total)


@dataclass
class GramTable:
    """Sorted hashes of n-grams, with a row of numbers for each: one per language."""

    hashes: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the given hashes, and which of them are there."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


@dataclass
class LanguageModels:
    """Models of several languages and what was learned about their scores."""

    languages: list[str]
    grams: list[GramTable]  # by length: log probability of the last character after the others
    rests: list[GramTable]  # by length of what comes before: log share left to shorter n-grams
    usual: np.ndarray
    limit: np.ndarray
    sharpness: float = 1.0

    def log_probabilities(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """For each character and language, the log probability after the characters before it."""
        return self._after(codes, np.arange(len(codes)), order)

    def _after(self, codes: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
        if not length:
            return np.full((len(places), len(self.languages)), -np.log(0x3000))
        at, found = self.grams[length - 1].find(gram_hashes(codes, length)[places])
        out = self.grams[length - 1].values[at]
        if not found.all():
            rare = places[~found]
            before = np.concatenate([[SPACE], codes[:-1]])
            at, known = self.rests[length - 1].find(gram_hashes(before, length - 1)[rare])
            rest = np.where(known[:, None], self.rests[length - 1].values[at], 0.0)
            out[~found] = rest + self._after(codes, rare, length - 1)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and the numbers of characters."""
        codes, begins = letters(texts)
        logs = self.log_probabilities(codes).astype(np.float64)
        for k in range(LEAD):
            logs[begins[:-1] + k] = 0
        sums = np.stack([np.add.reduceat(logs[:, k], begins[:-1]) for k in range(logs.shape[1])], axis=1)
        sizes = np.diff(begins) - LEAD
        return -sums / np.maximum(sizes, 1)[:, None], sizes

    def judge(self, texts: list[str]) -> pd.DataFrame:
        """Language, score and rejection of each text."""
        entropy, sizes = self.entropies(texts)
        best = entropy.argmin(axis=1)
        shares = np.exp(-self.sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
        strange = strangeness(entropy[np.arange(len(best)), best] - self.usual[best], sizes)
        return pd.DataFrame(
            {
                "language": np.where(sizes > 0, np.array(self.languages, object)[best], "und"),
                "score": np.where(sizes > 0, 1 / shares.sum(axis=1), 0.0),
                "rejected": (sizes == 0) | (strange > self.limit[best]),
            }
        )


def strangeness(excess: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Entropy above the usual, less so for short texts, whose entropy varies more."""
    return excess * np.sqrt(sizes / (sizes + 200))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-grams of each batch by language and length, with the hashes of their beginning and end."""
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(batch.column("text").to_pylist(), object)
        for language in set(languages):
            codes, _ = letters(list(texts[languages == language]))
            before = np.concatenate([[SPACE], codes[:-1]])
            for length in range(1, ORDER + 1):
                gram, first, count = np.unique(gram_hashes(codes, length), return_index=True, return_counts=True)
                columns = [gram, gram_hashes(before, length - 1)[first], gram_hashes(codes, length - 1)[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(gram)), pa.array([length] * len(gram), pa.int32())]
                    + [pa.array(x.view(np.int64)) for x in columns]
                    + [pa.array(count)],
                    ["lang", "length", "gram", "before", "end", "count"],
                )


def _smooth(counts: pd.DataFrame, languages: list[str]) -> tuple[list[GramTable], list[GramTable]]:
    """Interpolated Kneser-Ney models of all languages from their n-gram counts."""
    grams, rests = [], []
    lower = None
    for length in range(1, ORDER + 1):
        own = counts[counts.length == length]
        if length < ORDER:  # shorter n-grams count by how many different characters precede them
            longer = counts[counts.length == length + 1].groupby(["lang", "end"]).size().rename("count").reset_index()
            own = own.drop(columns="count").merge(longer, left_on=["lang", "gram"], right_on=["lang", "end"])
        hashes, begins = np.unique(own.gram.to_numpy().view(np.uint64)), np.unique(own.before.to_numpy().view(np.uint64))
        table = GramTable(hashes, np.zeros((len(hashes), len(languages)), np.float32))
        rest = GramTable(begins, np.zeros((len(begins), len(languages)), np.float32))
        _, first = np.unique(own.gram.to_numpy().view(np.uint64), return_index=True)
        begin_of = np.searchsorted(begins, own.before.to_numpy().view(np.uint64)[first])
        if lower is None:
            shorter = np.full((len(hashes), len(languages)), 1 / 0x3000)
        else:
            ends = own["end_x" if "end_x" in own else "end"].to_numpy().view(np.uint64)[first]
            at, found = lower.find(ends)
            shorter = np.where(found[:, None], np.exp(lower.values[at].astype(np.float64)), 1e-7)
        for k, language in enumerate(languages):
            mine = own[own.lang == language]
            n = mine["count"].to_numpy()
            ones, twos = (n == 1).sum(), (n == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            total, kinds = np.zeros(len(begins)), np.zeros(len(begins))
            at = np.searchsorted(begins, mine.before.to_numpy().view(np.uint64))
            np.add.at(total, at, n)
            np.add.at(kinds, at, 1)
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            count = np.zeros(len(hashes))
            count[np.searchsorted(hashes, mine.gram.to_numpy().view(np.uint64))] = n - discount
            chance = count / np.maximum(total[begin_of], 1) + left[begin_of] * shorter[:, k]
            table.values[:, k], rest.values[:, k] = np.log(chance), np.log(left)
        grams.append(table)
        rests.append(rest)
        lower = table
    return grams, rests


def train_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = 1500) -> LanguageModels:
    """Learn the languages that occur in ``lang_col``.

    At most ``per_language`` documents of each language are used, picked by a
    hash of their ids; four in five make the model, the rest set its limits. A
    held-back text is also judged as if its own language had not been learned.
    The limits lie halfway between what nearly all texts of a language keep to
    and what nearly all such foreign texts exceed. Documents without a language or a text are left out,
    and of rows that repeat an id in a language, one text counts.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    picked = first_of_each(rows.select("id", "lang").distinct(), "lang", [F.xxhash64("id"), F.asc("id")], per_language)
    rows = rows.join(F.broadcast(picked.withColumnRenamed("rank", "nth")), ["id", "lang"])
    rows = rows.groupBy("id", "lang", "nth").agg(F.min("text").alias("text"))
    grams = rows.where("nth % 5 != 0 OR nth = 1").select("lang", "text").mapInArrow(
        _count_grams, "lang string, length int, gram long, before long, end long, count long"
    )
    counts = grams.groupBy("lang", "length", "gram", "before", "end").agg(F.sum("count").alias("count")).toPandas()
    languages = sorted(counts.lang.unique())
    models = LanguageModels(languages, [], [], np.zeros(len(languages)), np.full(len(languages), np.inf))
    if not languages:
        return models
    models.grams, models.rests = _smooth(counts, languages)
    held = held_back_scores(rows.where("nth % 5 = 0").select("lang", "text"), models)
    held = held[held["size"] > 0]
    fits = []
    for k, language in enumerate(languages):
        mine = held[held.lang == language]
        if len(mine):
            entropy = np.stack(mine.entropy)
            models.usual[k] = np.median(entropy[:, k])
            own = strangeness(entropy[:, k] - models.usual[k], mine["size"].to_numpy())
            models.limit[k] = np.quantile(own, KEPT, method="lower")  # one mislabelled text among few does not count
            fits.append((entropy, np.full(len(mine), k)))
    if fits:
        models.limit = np.maximum(models.limit, (models.limit + _foreign_limit(held, models)) / 2)
        models.sharpness = _sharpness(np.concatenate([x for x, _ in fits]), np.concatenate([y for _, y in fits]))
    return models


def _foreign_limit(held: pd.DataFrame, models: LanguageModels) -> float:
    """The strangeness that nearly all held-back texts exceed when their own language is left out.

    A language's model does not depend on the others, so its column is all there is to leave out.
    """
    if held.lang.nunique() < 2:
        return ALONE
    entropy, rows = np.stack(held.entropy), np.arange(len(held))
    entropy[rows, np.searchsorted(models.languages, held.lang.to_numpy(str))] = np.inf
    best = entropy.argmin(axis=1)
    return float(np.quantile(strangeness(entropy[rows, best] - models.usual[best], held["size"].to_numpy()), MISSED))


def held_back_scores(rows: DataFrame, models: LanguageModels) -> pd.DataFrame:
    """Entropies of the held-back documents."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 64):
                piece = batch.slice(row, 64)
                entropy, sizes = models.entropies(piece.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array(list(entropy)), pa.array(sizes)], ["lang", "entropy", "size"])

    return rows.mapInArrow(score, "lang string, entropy array<double>, size long").toPandas()


def _sharpness(entropy: np.ndarray, right: np.ndarray) -> float:
    """The factor at which the languages' shares fit the held-back documents best."""
    def loss(factor: float) -> float:
        shares = np.exp(-factor * (entropy - entropy.min(axis=1, keepdims=True)))
        return -np.log(shares[np.arange(len(right)), right] / shares.sum(axis=1) + 1e-9).mean()

    return min((2.0**k for k in range(-2, 8)), key=loss)


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Judge the language of every whole text.

    Returns the rows of ``docs`` as a struct ``doc`` with ``language``
    (``und`` for a text without letters or a null), ``score`` from 0 to 1 and
    ``rejected``: no letters, or unlike every language that was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("language string, score double, rejected boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        texts, found, first = texts.fillna("").tolist(), [], 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK_CHARS):
                size, last = size + len(texts[last]), last + 1
            found.append(shared.value.judge(texts[first:last]))
            first = last
        return pd.concat(found) if found else pd.DataFrame({"language": [], "score": [], "rejected": []})

    if not models.languages:
        judged: Column = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    else:
        judged = judge(text_col)
    return docs.select(F.struct("*").alias("doc"), judged.alias("judged")).select("doc", "judged.*")
