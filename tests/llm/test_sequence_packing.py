"""Packing documents into token sequences, on texts made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm.sequence_packing import document_pieces, document_sequences, pack_lengths, pack_pieces, packed_sequences

CAPACITY = 32


def folder_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("capacity, count", [(1, 10), (16, 1000), (1024, 5000), (1024, 1), (1024, 0)])
def test_sequences_are_gapless_and_few(capacity, count):
    lengths = np.random.default_rng(count).integers(1, capacity + 1, count)
    sequence, offset = pack_lengths(lengths, capacity)
    filled = np.zeros(sequence.max(initial=-1) + 1, np.int64)
    for place in np.lexsort((offset, sequence)):
        assert offset[place] == filled[sequence[place]]
        filled[sequence[place]] += lengths[place]
    assert (filled <= capacity).all() and (filled > 0).all()
    large = int((2 * lengths > capacity).sum())  # no two of these share a sequence
    assert len(filled) <= 1.02 * max(-(-lengths.sum() // capacity), large) + 2


@pytest.fixture(scope="module")
def texts(spark):
    rng = np.random.default_rng(1)
    words = ["the", "crash", "é😀", "don't", "  ", "\n", "<|endoftext|>", "12345"]
    texts = [None, "", " ", "x" * 4000] + [" ".join(rng.choice(words, rng.integers(1, 90))) for _ in range(300)]
    return [(n, text) for n, text in enumerate(texts)] + [(None, "lost id"), (7, texts[7]), (7, texts[7])]


def test_sequences_hold_every_document(spark, texts):
    docs = spark.createDataFrame([(*row, "x", 1) for row in texts], "doc_id long, text string, ids string, length int").repartition(4)
    packed = pack_pieces(document_pieces(docs, folder_file("byte_bpe_50k.tiktoken"), CAPACITY, end_id=2), CAPACITY).cache()
    sequences = {row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in packed_sequences(packed).collect()}
    assert all(len(ids) <= CAPACITY for ids in sequences.values())
    tokenizer = Tokenizer.from_file(folder_file("byte_bpe_50k.json"))
    expected = sorted((str(n), tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])) for n, text in texts)
    whole = {}
    for row in sorted(packed.collect(), key=lambda row: row["piece"]):
        ids = sequences[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]]
        assert ids.tobytes() == row["ids"] and (row["piece"] == 0 or row["length"] == CAPACITY)
        whole.setdefault((row["doc_id"], row["piece"]), []).append((row["start"], ids))
    documents = []
    for n in {n for n, _ in whole}:
        pieces = [whole[n, piece] for piece in range(sum(1 for other, _ in whole if other == n))]
        for copy in range(len(pieces[0])):
            ids = np.concatenate([piece[copy][1] for piece in pieces])
            assert [piece[copy][0] for piece in pieces] == np.cumsum([0, *(len(piece[copy][1]) for piece in pieces)])[:-1].tolist()
            documents.append((str(n), tuple(ids.tolist())))
    assert sorted(documents) == expected


def test_digest_of_each_piece(spark, texts, tmp_path):
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(folder_file("byte_bpe_50k.json"))
    rows = document_sequences(spark, str(tmp_path)).collect()
    by_id = dict(texts)
    for row in rows:
        ids = tokenizer.encode(by_id[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        piece = np.array(ids[row["start"] : row["start"] + row["length"]], "<u4")
        assert row["ids_crc32"] == zlib.crc32(piece.tobytes())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = document_pieces(docs, folder_file("byte_bpe_50k.tiktoken"), CAPACITY, end_id=2)
    assert pack_pieces(pieces, CAPACITY).count() == 0
