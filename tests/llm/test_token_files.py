from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.token_files import PieceEncoder, pack, read_documents, read_ids, unpack, write_token_blocks
from tallyhouse.session import new_work_dir


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packing_returns_any_part(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    for start, stop in ((0, 1000), (3, 4), (501, 998), (7, 7)):
        assert np.array_equal(unpack(packed, bits, start, stop), ids[start:stop])


def test_file_holds_the_tokenizers_ids(spark, sf0001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(r.doc_id * 3, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(60).collect()]
    rows += [(7, None), (8, ""), (10, " \n\t "), (11, "Á ́b\x1cc\x85d e it's <|endoftext|> 日本\r\nx"), (11, "again"), (None, "no id")]
    folder = new_work_dir(spark, "tokens")
    write_token_blocks(spark.createDataFrame(rows, "doc_id long, text string"), folder, path, 2, block_ids=500)
    tokenizer, want, start = Tokenizer.from_file(path), [], 0
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, ids, zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    got = sorted(read_documents(spark, folder).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.ids, r.ids_crc32) for r in got if r.doc_id != 11] == [x for x in want if x[0] != 11]
    whole = [i for r in got for i in r.ids]
    assert read_ids(spark, folder, 1234, 5678).tolist() == whole[1234:5678]
    assert read_ids(spark, folder, start - 1, start + 9).tolist() == [2]


def test_empty_table(spark):
    folder = new_work_dir(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_blocks(spark.createDataFrame([], "doc_id long, text string"), folder, path, 2)
    assert read_documents(spark, folder).count() == 0


def test_tokenizer_whose_tokens_hold_spaces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["two words", "  more\nlines \n\n here", "", "it's  12 é"]
    folder = new_work_dir(spark, "tokens")
    write_token_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder, path, 2)
    want = [[*found.ids, 2] for found in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [r.ids for r in sorted(read_documents(spark, folder).collect(), key=lambda r: r.doc_id)] == want


def test_words_with_accents_are_encoded_together():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer, alone = PieceEncoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path), set()

    class Watched:
        encode = staticmethod(tokenizer.encode)

        def encode_batch_fast(self, texts, **options):
            alone.update(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    text = "Élan, garçon naïve. 日本 ΣΑΣ Straße ŉ İzmir e\u0301té ǅ ª x"
    assert encoder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert alone == {",", ".", "İzmir", "e\u0301té"}


def test_letters_that_fall_apart_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "naïve \u0958 été"  # the letter in the middle becomes a letter and a mark
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert PieceEncoder(Path(path).read_text("utf-8")).encode([text])[0].tolist() == want


def test_a_word_is_looked_up_once_whatever_ends_it():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = PieceEncoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)
    texts = ["Word, word. WORD\nword", "", "word.", ". ,  word"]
    want = [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == want
    assert set(encoder.known) == {"word", ".", ",", ""}
