"""BPE encoding and decoding of a corpus through a table of distinct words.

The tokenizer drops white space and never merges across it, so a text's ids
are its words' ids in order.  Each distinct word of the corpus is encoded once
and its ids are joined back by position.  Decoding joins ids to the pieces of
the vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.corpus import read_table
from crashlens.llm.distinct_words import with_word_values


@cache
def load_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def read_definition(path: str) -> str:
    """A tokenizer's JSON definition without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def split_on_space(text: str) -> list[str]:
    """Runs of anything but ASCII white space."""
    return [word.decode() for word in text.encode().split()]


def vocabulary_pieces(tokenizer_path: str) -> list[str | None]:
    """The vocabulary's pieces, special ones included, by id."""
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True)
    by_id = {number: piece for piece, number in vocabulary.items()}
    return [by_id.get(number) for number in range(max(by_id) + 1)]


def join_pieces(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """Join ids to their pieces; a tokenizer without a decoder step puts a space between them."""
    return pa.compute.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values)), " ")


def encode_documents(docs: DataFrame, tokenizer_path: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids) for every row of ``docs``, repeats included.

    Ids equal those of the tokenizer on the whole text, without added special
    tokens, truncation or padding.  NULL and blank texts give an empty array.
    The driver reads the tokenizer; it must drop white space when encoding.
    With ``decode`` the ids are decoded again in the same pass, as ``decoded``.
    """
    definition = read_definition(tokenizer_path)
    pieces = vocabulary_pieces(tokenizer_path) if decode else []

    def word_ids(words: list[str]) -> list[list[int]]:
        encoded = load_tokenizer(definition).encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encoded]

    def text_ids(offsets: np.ndarray, places: np.ndarray, values: pa.Array) -> dict[str, pa.Array]:
        own = values.take(pa.array(places))
        tokens_to = np.concatenate([[0], np.cumsum(own.value_lengths().to_numpy())])
        ids = pa.ListArray.from_arrays(pa.array(tokens_to[offsets], pa.int32()), own.flatten())
        return {"ids": ids} | ({"decoded": join_pieces(ids, pa.array(pieces))} if decode else {})

    returns = "ids array<int>" + ", decoded string" * decode
    return with_word_values(docs, split_on_space, word_ids, pa.list_(pa.int32()), text_ids, returns)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``; NULL counts as no ids."""
    pieces = vocabulary_pieces(tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(batch["ids"].fill_null([]).to_pylist(), pa.list_(pa.int32()))
            yield pa.record_batch(
                [*batch.columns, join_pieces(ids, pa.array(pieces))], names=[*batch.schema.names, "decoded"]
            )

    kept = encoded.drop("decoded")
    returns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema)
    return kept.mapInArrow(decode, f"{returns}, decoded string")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text of ``documents`` encoded and decoded again, as counts and digests.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by a space) and ``decoded_sha256``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = encode_documents(read_table(spark, folder, "documents"), path, decode=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
