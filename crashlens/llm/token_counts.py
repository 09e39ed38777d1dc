"""Exact token counts of every prefix of a text, for truncation and budgets.

A byte-level BPE tokenizer starts a new token at a single space between two
visible characters.  So the count at each such place follows from the one
before: tokens(up to word i) = tokens(up to word i - 1) + tokens(word i).  The
running counts are stored with the byte each prefix ends at, and questions such
as "how much of this text fits 512 tokens" are then array look-ups: nothing is
encoded again.  Each distinct word of the corpus is encoded once.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.bpe import load_tokenizer, read_definition
from crashlens.llm.corpus import read_table
from crashlens.llm.distinct_words import with_word_values

_WORD_START = re.compile(r"(?<=\S)(?= \S)")


def prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts of all prefixes that end with a word, for every row of ``docs``.

    Returns ``doc_id``, ``prefix_bytes`` (where each prefix ends, in UTF-8
    bytes, ascending; the last is the whole text) and ``prefix_tokens`` (its
    tokens).  NULL texts count as empty and have one prefix of nothing.
    Special strings in a text count as the tokenizer treats them by default.
    """
    definition = read_definition(tokenizer_path)

    def tokens_and_bytes(words: list[str]) -> list[tuple[int, int]]:
        encoded = load_tokenizer(definition).encode_batch_fast(words, add_special_tokens=False)
        return [(len(encoding), len(word.encode())) for word, encoding in zip(words, encoded)]

    def running(offsets: np.ndarray, places: np.ndarray, values: pa.Array) -> dict[str, pa.Array]:
        each = values.flatten().to_numpy().reshape(-1, 2)
        columns = {}
        for name, own in (("prefix_tokens", each[:, 0]), ("prefix_bytes", each[:, 1])):
            total = np.concatenate([[0], np.cumsum(own[places], dtype=np.int64)])
            before = np.repeat(total[offsets[:-1]], np.diff(offsets))
            columns[name] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(total[1:] - before))
        return columns

    return with_word_values(
        docs, _WORD_START.split, tokens_and_bytes, pa.list_(pa.int32(), 2), running,
        "prefix_tokens array<long>, prefix_bytes array<long>",
    )


def bytes_within(budget: int) -> Column:
    """Bytes of the longest stored prefix of at most ``budget`` tokens; 0 if none fits."""
    fitting = F.size(F.filter("prefix_tokens", lambda tokens: tokens <= budget))
    return F.when(fitting > 0, F.element_at("prefix_bytes", fitting)).otherwise(F.lit(0))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every text of ``documents``, and whether it exceeds ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = prefix_counts(read_table(spark, folder, "documents"), path)
    n_tokens = F.element_at("prefix_tokens", -1)
    return counted.select(
        "doc_id",
        F.element_at("prefix_bytes", -1).alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        bytes_within(limit).alias("bytes_within_limit"),
    )
