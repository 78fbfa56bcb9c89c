"""A word n-gram language model of a whole corpus, and the log probability of texts under it.

The model is an interpolated modified Kneser-Ney model of three words (Chen and
Goodman, 1999). Tasks count in packed runs, sorted arrays of mixed keys and
their counts, which are shuffled by ranges of the mixed keys and merged there;
every range thus gets its even share whatever the frequent words are. The merged
ranges are the model: files of sorted arrays in the shared work folder, which the
scoring tasks map into memory and search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.file_store import open_store, write_whole
from tallyhouse.llm.text_hashing import SPACED_WORDS, mix64, text_chunks, unmix64, word_hashes
from tallyhouse.llm.work_tables import saved_once
from tallyhouse.session import new_work_dir

END = np.uint64(0x454E44)  # the token after a text's last word; no word hashes to it but by chance
RUN_TOKENS = 1_500_000
RANGE_TOKENS = 2_000_000
RANGE_IDS = 1 << 19
RUNS = "range int, keys binary, counts binary"

_opened: dict[str, tuple] = {}


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a batch of texts, and where each text's begin."""
    words, firsts = word_hashes(data, offsets, SPACED_WORDS)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of so many equal ranges of all hashes each one lies in; rises with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def spans(rising: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value of a rising array, and where its run begins and ends."""
    if len(rising):
        cuts = [0, *(np.flatnonzero(np.diff(rising)) + 1).tolist(), len(rising)]
        yield from zip(rising[cuts[:-1]].tolist(), cuts[:-1], cuts[1:], strict=True)


def packed(keys: np.ndarray) -> bytes:
    """Rising keys as the first one and the steps between them, each in as few bytes as the largest step needs."""
    steps = np.diff(keys)
    width = max((int(steps.max()).bit_length() + 7) // 8, 1) if len(steps) else 1
    return bytes([width]) + keys[:1].tobytes() + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8, offset=9).reshape(-1, data[0])
    keys = np.zeros((len(steps) + 1, 8), np.uint8)
    keys[0] = np.frombuffer(data, np.uint8, 8, 1)
    keys[1:, : data[0]] = steps
    return np.cumsum(keys.view("<u8")[:, 0], dtype=np.uint64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first, axis=0)


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Counts in as few bytes each as the largest needs; most need one."""
    return counts.astype(np.min_scalar_type(int(counts.max())) if len(counts) else np.uint8)


def run_batch(keys: np.ndarray, counts: np.ndarray, within: np.ndarray) -> pa.RecordBatch:
    """A packed run of rising keys as one row for each range; ``within`` has the ranges and rises."""
    parts = list(spans(within))
    columns = [
        pa.array([at for at, _, _ in parts], pa.int32()),
        pa.array([packed(keys[i:j]) for _, i, j in parts], pa.binary()),
        pa.array([narrowed(counts[i:j]).tobytes() for _, i, j in parts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["range", "keys", "counts"])


def merged_ranges(runs: DataFrame, ranges: int, finish: Callable, schema: str, columns: int = 1) -> DataFrame:
    """Sum the runs of each range in a task of its own and hand the result to ``finish(range, keys, counts)``, which yields batches."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, counts, size = None, [], [], 0
        for batch in batches:
            for at, k, c in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if at != now:
                    if keys:
                        yield from finish(now, *summed(np.concatenate(keys), np.concatenate(counts)))
                    now, keys, counts, size = at, [], [], 0
                keys.append(unpacked(k))
                width = len(c) // (len(keys[-1]) * columns)
                counts.append(np.frombuffer(c, f"u{width}").reshape(-1, columns).astype(np.int64))
                size += len(keys[-1])
                if size > 2 * len(keys[0]) + RUN_TOKENS // columns:  # keep what is held near the size of the result
                    k, c = summed(np.concatenate(keys), np.concatenate(counts))
                    keys, counts, size = [k], [c], len(k)
        if keys:
            yield from finish(now, *summed(np.concatenate(keys), np.concatenate(counts)))

    return runs.repartitionById(ranges, "range").mapInArrow(merge, schema)


def _runs_of(texts: Iterator[pa.RecordBatch], keys_of: Callable, ranges: int) -> Iterator[pa.RecordBatch]:
    """Count the keys of all texts of a task in runs of bounded size."""
    held: list[np.ndarray] = []

    def run() -> pa.RecordBatch:
        # mixing loses nothing, and spreads the keys evenly over the ranges
        keys, counts = np.unique(mix64(np.concatenate(held)), return_counts=True)
        return run_batch(keys, counts, range_of(keys, ranges))

    for batch in texts:
        for _, data, offsets in text_chunks(batch.column(0)):
            held.append(keys_of(*tokens_of(data, offsets)))
            if sum(map(len, held)) >= RUN_TOKENS:
                yield run()
                held.clear()
    if held:
        yield run()


class Counts:
    """Rows of counts in a file: a byte for each count, and apart from them the rows that hold a larger one."""

    def __init__(self, data: np.ndarray, columns: int):
        self.size, large = data[:16].view(np.int64).tolist() if len(data) else (0, 0)
        ends = 16 + 8 * large, 16 + 8 * large * (1 + columns)
        self.large, self.values = data[16 : ends[0]].view(np.int64), data[ends[0] : ends[1]].view(np.int64).reshape(-1, columns)
        self.small = data[ends[1] :].reshape(-1, columns)

    def rows(self, places: np.ndarray | slice) -> np.ndarray:
        rows = self.small[places].astype(np.int64)
        wide = np.flatnonzero((rows == 255).any(axis=1))
        if len(wide):
            rows[wide] = self.values[np.searchsorted(self.large, wide if isinstance(places, slice) else places[wide])]
        return rows

    @staticmethod
    def write(out, rows: np.ndarray) -> None:
        large = np.flatnonzero((rows >= 255).any(axis=1))
        for part in (np.array([len(rows), len(large)]), large, rows[large], np.minimum(rows, 255).astype(np.uint8)):
            out.write(np.ascontiguousarray(part).tobytes())


class SortedRanges:
    """Files of sorted hashes with counts, one for each range, mapped into memory as they are needed."""

    def __init__(self, folder: str, ranges: int):
        self.folder, self.ranges, self.files = folder, ranges, {}

    def file(self, at: int) -> tuple[np.ndarray, Counts]:
        if at not in self.files:
            data = map_file(f"{self.folder}/{at:07d}", np.uint8)
            n = int(data[:8].view(np.uint64)[0]) if len(data) else 0
            self.files[at] = data[8 : 8 + 8 * n].view(np.uint64), Counts(data[8 + 8 * n :], 1)
        return self.files[at]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For sorted hashes: the range and place each would have there, and its count, 0 if it is absent."""
        within = range_of(hashes, self.ranges)
        places, counts = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        for at, i, j in spans(within):
            keys, values = self.file(at)
            if len(keys):
                places[i:j] = np.searchsorted(keys, hashes[i:j])
                near = np.minimum(places[i:j], len(keys) - 1)
                counts[i:j] = np.where(keys[near] == hashes[i:j], values.rows(near)[:, 0], 0)
        return within, places, counts


def map_file(uri: str, kind: type) -> np.ndarray:
    """A file as an array: mapped where the shared folder is mounted, else read. A missing file is empty."""
    store, path = open_store(uri)
    if store.get_file_info(path).size in (None, 0):
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def _write_range(folder: str, at: int, hashes: np.ndarray, counts: np.ndarray) -> None:
    """Write how many hashes there are, the hashes, and their counts."""

    def write(out) -> None:
        out.write(np.uint64(len(hashes)).tobytes())
        out.write(np.ascontiguousarray(hashes).tobytes())
        Counts.write(out, counts[:, None])

    write_whole(f"{folder}/{at:07d}", str(TaskContext.get().taskAttemptId()), write)


def discounts(n: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    taken = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k * 0.5 for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(x, 0.1), k) for k, x in enumerate(taken, 1))])


@dataclass
class Model:
    """What a scoring task needs to know of a model, whose large arrays stay in files."""

    folder: str
    ranges: int
    id_begins: np.ndarray  # id of the first word of each range
    tokens: int
    pair_begins: np.ndarray  # id of the first word pair of each range
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pairs: int  # kinds of word pairs, by which single words are weighed
    word_rest: float  # share of all word pairs' kinds that the discounts free

    def open(self) -> Model:
        """Find the model's files; workers keep them mapped from task to task."""
        if self.folder not in _opened:
            _opened.clear()
            _opened[self.folder] = *(SortedRanges(f"{self.folder}/{name}", self.ranges) for name in ("words", "pairs", "triples")), {}
        self.words, self.seen, self.triples, self.stats = _opened[self.folder]
        return self

    @property
    def vocabulary(self) -> int:
        return int(self.id_begins[-1])

    @property
    def text_start(self) -> int:
        """Stands for the pair before a text's first token; an unknown pair has the id after it."""
        return int(self.pair_begins[-1])

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of words; an unknown word has the id after the last."""
        mixed, back = np.unique(mix64(hashes), return_inverse=True)
        within, places, counts = self.words.find(mixed)
        ids = np.where(counts > 0, self.id_begins[within] + places, self.vocabulary)
        return ids[back], counts[back]

    def pair_ids(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        mixed, back = np.unique(mix64(pair_keys(before, ids)), return_inverse=True)
        within, places, counts = self.seen.find(mixed)
        return np.where(counts > 0, self.pair_begins[within] + places, self.text_start + 1)[back]

    def keys_of_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """The keys of pairs with the given ids, which rise."""
        keys = np.zeros(len(pairs), np.uint64)
        for at, i, j in spans(np.searchsorted(self.pair_begins, pairs, "right") - 1):
            keys[i:j] = self.seen.file(at)[0][pairs[i:j] - self.pair_begins[at]]
        return unmix64(keys)

    def triple_keys(self, pairs: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return pairs.astype(np.uint64) * np.uint64(self.vocabulary + 2) + ids.astype(np.uint64)

    def of_ids(self, ids: np.ndarray, name: str = "stats") -> np.ndarray:
        """For each id of a word or pair: its weight as a beginning, what follows it once, twice and more often, and its weight as an end."""
        known, back = np.unique(ids, return_inverse=True)
        rows = np.zeros((len(known), 5), np.int64)
        for at, i, j in spans(known // RANGE_IDS):
            if (name, at) not in self.stats:
                self.stats[name, at] = Counts(map_file(f"{self.folder}/{name}/{at:07d}", np.uint8), 5)
            table, places = self.stats[name, at], known[i:j] % RANGE_IDS
            held = int(np.searchsorted(places, table.size))
            rows[i : i + held] = table.rows(places[:held])
        return rows[back]

    def log_probabilities(self, ids: np.ndarray, before: np.ndarray, context: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the token before it and the pair that ends there."""
        pairs = self.of_ids(self.pair_ids(before, ids), "pair-stats")
        return self._logs(ids, context, self.of_ids(ids), self.of_ids(before), pairs, self.of_ids(context, "pair-stats"))

    def text_log_probabilities(self, ids: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """log10 of the probability of each token of whole texts, which begin at ``firsts``."""
        start = self.vocabulary + 1
        pairs = self.pair_ids(_before(ids, firsts, start), ids)
        # what a token's beginnings need was looked up for the token before it
        words, ends = self.of_ids(ids), self.of_ids(pairs, "pair-stats")
        first_word, first_pair = self.of_ids(np.array([start]))[0], self.of_ids(np.array([self.text_start]), "pair-stats")[0]
        before, context = _before(words, firsts, first_word), _before(ends, firsts, first_pair)
        return self._logs(ids, _before(pairs, firsts, self.text_start), words, before, ends, context)

    def _logs(self, ids: np.ndarray, context: np.ndarray, *rows: np.ndarray) -> np.ndarray:
        """The same, given what ``of_ids`` has of the tokens, those before them, the pairs that end in them, and their contexts."""
        of_word, of_before, of_pair, of_context = rows
        alone = of_word[:, 4]
        chance = np.full(len(ids), 1.0 / (self.vocabulary + 1))
        if self.pairs:
            chance = (alone - self.word_discounts[np.minimum(alone, 3)]) / self.pairs + self.word_rest * chance
        chance = interpolated(of_pair[:, 4], of_before, self.pair_discounts, chance)
        mixed, back = np.unique(mix64(self.triple_keys(context, ids)), return_inverse=True)
        return np.log10(interpolated(self.triples.find(mixed)[2][back], of_context, self.triple_discounts, chance))


def interpolated(count: np.ndarray, first: np.ndarray, off: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Chances from discounted counts after a beginning, with what the discounts free going to shorter n-grams."""
    total = np.maximum(first[:, 0], 1)
    longer = (count - off[np.minimum(count, 3)]) / total + first[:, 1:4] @ off[1:] / total * lower
    return np.where(first[:, 0] > 0, longer, lower)


def pair_keys(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return (before.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64)


def require_room(words: int, pairs: int = 0) -> None:
    """Fail where the ids of so many kinds of words and word pairs would not fit into a key."""
    if words + 2 > 2**32 or (pairs + 2) * (words + 2) > 2**64:
        raise OverflowError(f"{words} kinds of words and {pairs} kinds of word pairs are more than a model can number")


def _before(values: np.ndarray, firsts: np.ndarray, start: int | np.ndarray) -> np.ndarray:
    """The value of the token before each one, and ``start`` for the first of each text."""
    before = np.concatenate([[start], values[:-1]])
    before[firsts[:-1]] = start
    return before


def _kinds(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _write_stats(folder: str, at: int, ids: np.ndarray, rows: np.ndarray) -> None:
    places = (ids % np.uint64(RANGE_IDS)).astype(np.int64)
    table = np.zeros((int(places.max()) + 1, 5), np.int64)
    table[places] = rows
    write_whole(f"{folder}/{at:07d}", str(TaskContext.get().taskAttemptId()), lambda out: Counts.write(out, table))


def _stats_runs(begins: np.ndarray, counts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What n-grams with the given counts add to the numbers of their beginnings and of their ends."""
    of_begin = np.stack([counts, counts == 1, counts == 2, counts > 2, np.zeros_like(counts)], axis=1)
    of_end = np.zeros((len(ends), 5), np.int64)
    of_end[:, 4] = weights
    kinds = [_kinds(counts)]  # goes with the first row alone
    for ids, rows in ((begins, of_begin), (ends, of_end)):
        ids, rows = summed(ids.astype(np.uint64), rows)
        batch = run_batch(ids, rows, (ids // np.uint64(RANGE_IDS)).astype(np.int64))
        if len(batch):
            kinds += [None] * (len(batch) - len(kinds))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kinds, pa.list_(pa.int64()))], ["range", "keys", "counts", "kinds"])
            kinds = []


def _totals(df: DataFrame, column: str, n: int) -> list[int]:
    """The sum of each of an array column's ``n`` entries."""
    return [x or 0 for x in df.agg(*(F.sum(F.get(column, F.lit(k))).alias(str(k)) for k in range(n))).first()]


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all texts and write the model's files to the shared work folder.

    Tokens are the words between ASCII white space, with A-Z read as a-z, and
    one end for each text. A null text is empty. An empty table gives a model
    that expects nothing. Counts have no upper limit; a vocabulary beyond what
    ids can number raises an error.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "language-model")
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ranges = 1 + size // (6 * RANGE_TOKENS)

    def count_words(batches):
        return _runs_of(batches, lambda tokens, firsts: tokens, ranges)

    def write_words(at, keys, counts):
        _write_range(f"{folder}/words", at, keys, counts[:, 0])
        yield pa.RecordBatch.from_pylist([{"range": at, "words": len(keys), "tokens": int(counts.sum())}])

    words = saved_once(merged_ranges(texts.mapInArrow(count_words, RUNS), ranges, write_words, "range long, words long, tokens long"), "word-ranges").collect()
    sizes = np.zeros(ranges + 1, np.int64)
    for row in words:
        sizes[row.range + 1] = row.words
    model = Model(folder, ranges, np.cumsum(sizes), sum(r.tokens for r in words), np.zeros(ranges + 1, np.int64), *np.zeros((3, 4)), 0, 1.0)
    require_room(model.vocabulary)
    start = model.vocabulary + 1

    def count_pairs(batches):
        known = model.open()

        def keys_of(tokens, firsts):
            ids = known.ids(tokens)[0]
            return pair_keys(_before(ids, firsts, start), ids)

        return _runs_of(batches, keys_of, ranges)

    def write_pairs(at, keys, counts):
        _write_range(f"{folder}/pairs", at, keys, counts[:, 0])
        yield pa.RecordBatch.from_pylist([{"range": at, "pairs": len(keys)}])

    sizes = np.zeros(ranges + 1, np.int64)
    for row in saved_once(merged_ranges(texts.mapInArrow(count_pairs, RUNS), ranges, write_pairs, "range long, pairs long"), "pair-ranges").collect():
        sizes[row.range + 1] = row.pairs
    model = replace(model, pair_begins=np.cumsum(sizes))
    require_room(model.vocabulary, model.text_start)

    def count_triples(batches):
        known = model.open()

        def keys_of(tokens, firsts):
            ids = known.ids(tokens)[0]
            pairs = known.pair_ids(_before(ids, firsts, start), ids)
            return known.triple_keys(_before(pairs, firsts, known.text_start), ids)

        return _runs_of(batches, keys_of, ranges)

    def write_triples(at, keys, counts):
        _write_range(f"{folder}/triples", at, keys, counts[:, 0])
        of_three = unmix64(keys) < np.uint64(model.text_start * (model.vocabulary + 2))  # a text's first token has no pair before it
        yield pa.RecordBatch.from_pylist([{"kinds": _kinds(counts[of_three, 0])}])

    triples = saved_once(merged_ranges(texts.mapInArrow(count_triples, RUNS), ranges, write_triples, "kinds array<long>"), "triple-ranges")

    def count_by_pair(batches):
        known = model.open()
        for at in (at for batch in batches for at in batch.column(0).to_pylist()):
            mixed, counts = known.triples.file(at)
            keys = unmix64(mixed)
            order = np.argsort(keys)
            keys, counts = keys[order], counts.rows(slice(None))[order, 0]
            pairs, ids = (x.astype(np.int64) for x in np.divmod(keys, np.uint64(known.vocabulary + 2)))
            inner = pairs < known.text_start
            before = np.full(len(keys), start)
            before[inner] = (known.keys_of_pairs(pairs[inner]) & np.uint64(2**32 - 1)).astype(np.int64)
            # a pair weighs as much as it has kinds of tokens before it; at a text's start, where none can be, as often as it occurs
            ends = known.pair_ids(before, ids), np.where(inner, 1, counts)
            for batch in _stats_runs(pairs[inner], counts[inner], *ends):
                yield batch.select(["range", "keys", "counts"])

    def write_pair_stats(at, ids, rows):
        _write_stats(f"{folder}/pair-stats", at, ids, rows)
        keys = model.open().keys_of_pairs(ids.astype(np.int64))
        yield from _stats_runs(keys >> np.uint64(32), rows[:, 4], keys & np.uint64(2**32 - 1), np.ones(len(keys), np.int64))

    pair_ranges = 1 + model.text_start // RANGE_IDS
    by_pair = spark.range(0, ranges, 1, ranges).mapInArrow(count_by_pair, RUNS)
    pairs = saved_once(merged_ranges(by_pair, pair_ranges, write_pair_stats, f"{RUNS}, kinds array<long>", 5), "pair-stats-ranges")

    def write_stats(at, ids, rows):
        _write_stats(f"{folder}/stats", at, ids, rows)
        found = {"pairs": int(rows[:, 4].sum()), "kinds": _kinds(rows[:, 4])}
        yield pa.RecordBatch.from_pylist([found | {"by_count": [int((rows[:, 4] == k).sum()) for k in (1, 2)] + [int((rows[:, 4] > 2).sum())]}])

    id_ranges = 1 + (start + 1) // RANGE_IDS
    stats = saved_once(
        merged_ranges(pairs.select("range", "keys", "counts"), id_ranges, write_stats, "pairs long, kinds array<long>, by_count array<long>", 5), "stats-ranges"
    )
    model.triple_discounts = discounts(_totals(triples, "kinds", 4))
    model.pair_discounts = discounts(_totals(pairs, "kinds", 4))
    model.word_discounts = discounts(_totals(stats, "kinds", 4))
    model.pairs = stats.agg(F.sum("pairs")).first()[0] or 0
    if model.pairs:
        model.word_rest = float(np.dot(_totals(stats, "by_count", 3), model.word_discounts[1:]) / model.pairs)
    return model


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of each whole text, and that of a model of single words to compare it with.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and
    the end), ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (add-one smoothed single words), ``score``, and
    ``perplexity``. A null text is empty: its one token is the end.
    """
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.open()
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                tokens, firsts = tokens_of(data, offsets)
                ids, counts = known.ids(tokens)
                single = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
                whole = known.text_log_probabilities(ids, firsts)
                of_text = [np.add.reduceat(x, firsts[:-1]) for x in ((counts > 0).astype(np.int64), single, whole)]
                sizes = np.diff(firsts)
                columns = [batch.column(0).slice(row, len(sizes)), sizes, of_text[0], np.full(len(sizes), model.tokens), *of_text[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names)

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(score, schema).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def hash_fold(column: str | Column, folds: int) -> Column:
    """A stable fold for each id: crc32 of its text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string")) % folds
