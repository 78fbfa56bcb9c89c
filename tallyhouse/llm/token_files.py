"""Token ids of whole corpora in bit-packed blocks.

A vocabulary of 49,408 entries needs 16 bits an id, one of 32,000 needs 15:
ids are packed at that fixed width. A block holds the ids of whole documents
together with where each one ends, so a reader unpacks a block with a few numpy
calls and reaches any document or id without reading what comes before it.
Blocks are rows of Parquet files, which gives them checksummed, atomic writes
and a scan that skips blocks by their place.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 16
TEXT_BYTES = 4 << 20  # how much text is encoded at a time
CACHED_BYTES = 64 << 20
PIECE_OVERHEAD = 150  # what a dictionary entry takes besides its text and ids
SPACED = "Ab  cd\nef, 12 \n x. éa"  # a text with all kinds of separators

BLOCKS = "part int, block int, first long, ids long, bits int, doc_ids array<long>, ends array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as one string of bits, the highest bit of each first."""
    wide = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return wide[:, 4 - bits // 8 :].tobytes()
    return np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits :]).tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a packed block."""
    first = start * bits // 8
    data = np.frombuffer(packed, np.uint8, offset=first, count=-(-stop * bits // 8) - first)
    if bits % 8 == 0:
        whole = np.zeros((stop - start, 4), np.uint8)
        whole[:, 4 - bits // 8 :] = data.reshape(-1, bits // 8)
        return whole.view(">u4").ravel().astype(np.uint32)
    flags = np.unpackbits(data)[start * bits - first * 8 :][: (stop - start) * bits]
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, 32 - bits :] = flags.reshape(-1, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


def runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and lengths, one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def strings(column: pa.Array) -> list[str]:
    """The values of a column of texts, which pyarrow's ``to_pylist`` would turn into scalars one by one."""
    return column.to_numpy(zero_copy_only=False).tolist()


class PieceEncoder:
    """Encodes texts as a tokenizer does, asking it once for each different piece.

    Texts are cut into pieces, and the ids of pieces put together again, by
    columns: Python handles each different piece of some texts once.

    This holds for tokenizers that treat spaces and line feeds as mere
    separators: they drop them, and no token or rule reaches across one. With
    any other one, whole texts are encoded. If a tokenizer's tokens also
    mark the ends of words, it reads upper case as lower case and sets words
    apart from a full stop or comma, words of letters are looked up without
    either and encoded together, which saves most of the work.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0
        self.by_piece = self._ids(SPACED) == [i for piece in SPACED.split() for i in self._ids(piece)]
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix and self._ids("Word.") == self._ids("word") + self._ids("."):
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.marks_ends = bool(self.ends.any())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_piece:
            return [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        pieces = split.flatten().dictionary_encode()
        ids, lengths = self._ids_of_pieces(pieces.dictionary)
        order = pieces.indices.to_numpy()
        found = runs(ids, (np.cumsum(lengths) - lengths)[order], lengths[order])
        bounds = np.concatenate([[0], np.cumsum(lengths[order])])[split.offsets.to_numpy()]
        return [found[i:j] for i, j in pairwise(bounds.tolist())]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different pieces, one after another, and how many each piece has."""
        if not self.marks_ends:
            return self._look_up(strings(pieces))
        words = pc.utf8_rtrim(pieces, ".,")
        cut = pc.subtract(pc.binary_length(pieces), pc.binary_length(words))
        plain = pc.and_(pc.utf8_is_alpha(words), pc.less_equal(cut, 1))
        parts = pc.if_else(plain, pc.ascii_lower(words), pieces).dictionary_encode()
        ids, lengths = self._look_up([*strings(parts.dictionary), ".", ","])
        starts, lengths = np.append(np.cumsum(lengths) - lengths, 0), np.append(lengths, 0)
        # Each piece is a part and what follows it: a full stop, a comma or, as the last of the lengths says, nothing.
        both = np.full((len(pieces), 2), len(lengths) - 1)
        both[:, 0] = parts.indices.to_numpy()
        ended = pc.and_(plain, pc.equal(cut, 1))
        for back, mark in ((3, "."), (2, ",")):
            both[pc.and_(ended, pc.ends_with(pieces, mark)).to_numpy(zero_copy_only=False), 1] = len(lengths) - back
        return runs(ids, starts[both.ravel()], lengths[both.ravel()]), lengths[both].sum(axis=1)

    def _look_up(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one after another, and how many each part has."""
        if self.size > CACHED_BYTES:
            self.known, self.older, self.size = {}, self.known, 0
        new = {part for part in parts if part not in self.known}
        if new:
            self._learn(new)
        found = [self.known[part] for part in parts]
        ids = np.frombuffer(b"".join(found), np.uint32)
        return ids, np.fromiter(map(len, found), np.int64, len(found)) // ids.itemsize

    def _learn_together(self, words: list[str]) -> list[str]:
        """Encode words of letters as one text; returns them, or none if their tokens cannot be told apart."""
        ids = np.array(self._ids(" ".join(words)), np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if not words or len(ends) != len(words):
            return []
        packed, stops = ids.tobytes(), (ends * ids.itemsize).tolist()
        self.known.update((word, packed[i:j]) for word, i, j in zip(words, [0, *stops[:-1]], stops, strict=True))
        return words

    def _learn(self, parts: set[str]) -> None:
        known, older = self.known, self.older
        missing = {part for part in parts if part not in older}
        known.update((part, older[part]) for part in parts - missing)
        if self.marks_ends:
            words = [part for part in missing if part.isalpha()]
            # Letters that fall apart in lower case would make the count of ends useless, so they stay with the others.
            for plain in ([w for w in words if w.isascii()], [w for w in words if not w.isascii() and w.lower().isalpha()]):
                missing.difference_update(self._learn_together(plain))
        others = list(missing)
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[part] = np.array(found.ids, np.uint32).tobytes()
        self.size += sum(2 * len(part) + len(known[part]) + PIECE_OVERHEAD for part in parts)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> PieceEncoder:
    """The process's encoder, which keeps what it has learned from task to task."""
    return PieceEncoder(definition)


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode all texts and write their ids in ascending order of the documents' ids.

    Each document is followed by ``end_id``; a null text is empty. Null ids
    come first, and rows that repeat an id stand side by side.
    """
    from tokenizers import Tokenizer

    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    bits = max(1, (max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) - 1).bit_length())
    end = np.array([end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        parts: list[np.ndarray] = []
        held = 0

        def finished() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in parts])
            row = {"part": part, "block": block, "first": first, "ids": int(ends[-1]), "bits": bits}
            row |= {"doc_ids": doc_ids, "ends": ends.tolist(), "packed": pack(np.concatenate(parts), bits)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            rows = max(1, TEXT_BYTES * batch.num_rows // max(1, batch.nbytes))
            for row in range(0, batch.num_rows, rows):
                piece = batch.slice(row, rows)
                encoded = encoder.encode([x or "" for x in piece.column(1).to_pylist()])
                for doc_id, ids in zip(piece.column(0).to_pylist(), encoded, strict=True):
                    doc_ids.append(doc_id)
                    parts.append(np.concatenate([ids, end]))
                    held += len(ids) + 1
                    if held >= block_ids:
                        yield finished()
                        block, first = block + 1, first + held
                        doc_ids, parts, held = [], [], 0
        if parts:
            yield finished()

    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("ids", pa.int64()), ("bits", pa.int32())]
        + [("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())]
    )
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, BLOCKS).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file, with ``start``: how many ids come before each block."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each file part
    parts = blocks.groupBy("part").agg(F.sum("ids").alias("in_part"))
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("first")).drop("base")


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Each document of a token file: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and its ``ids``.

    The checksum is that of the ids as little-endian 32-bit integers. Without
    ``with_ids``, the ids themselves stay in the tasks.
    """
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = unpack(block["packed"], block["bits"], 0, block["ids"])
                ends = np.array(block["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[i:j].astype("<u4")) for i, j in zip(starts, ends, strict=True)]
                out = [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(out, [c.split()[0] for c in columns.split(", ")])

    return read_token_blocks(spark, path).select("start", "bits", "ids", "doc_ids", "ends", "packed").mapInArrow(read, columns)


def read_ids(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of the whole file, from the blocks that hold them alone."""
    blocks = read_token_blocks(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("ids") > start))
    found = blocks.orderBy("start").select("start", "bits", "ids", "packed").collect()
    cut = [unpack(b.packed, b.bits, max(0, start - b.start), min(b.ids, stop - b.start)) for b in found]
    return np.concatenate([np.zeros(0, np.uint32), *cut])
