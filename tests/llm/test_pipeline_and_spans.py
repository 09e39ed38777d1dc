"""The whole pipeline on known documents, and personal data against plain patterns.  Planted texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

from helpers import data_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crashlens.llm.personal_data import document_personal_data
from crashlens.llm.quality import fit_on_labelled, quality_score

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Invented personal data, valid and nearly valid.
TEXTS = [
    None, "", "write to jo.doe+x@mail.example.org, or a@b", "😀 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 4111-1111-1111-1111 12", "call +1 (555) 010-9999 or +12 34 or +1234567890123456",
    "x@y.z " * 3000, "+49 30 1234567 é+49 30 1234567",
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if place % 2 == 0 else sum(divmod(2 * d, 10)) for place, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row["doc_id"]: row for row in document_personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        found = {kind: [m for m in re.finditer(pattern, text or "") if is_valid(kind, m[0])] for kind, pattern in PATTERNS.items()}
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, matches in found.items() for m in matches]
        row = rows[doc_id]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [len(matches) for matches in found.values()]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row["spans"].split(",")) | {""}


def test_pipeline_keeps_good_documents_once_and_without_addresses(spark, tmp_path):
    documents, labels = (spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("documents", "labels"))
    best = documents.where(quality_score(fit_on_labelled(spark, data_dir("sf0.001"), documents), "text") >= 0.6)
    source = best.where(F.size(F.split("text", " ")) > 60).orderBy("doc_id").first()
    copy = (10**6, source["text"], *source[2:])
    address = (10**6 + 1, " ".join(reversed(source["text"].split())) + " mail zoe.invented@mail.example.org", *source[2:])
    documents.unionByName(spark.createDataFrame([copy, address], documents.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    taken = [row["doc_id"] for row in rows]
    assert 10**6 not in taken and max(map(taken.count, taken)) <= 3
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [tokenizer.decode(list(row["ids"]), skip_special_tokens=False) for row in rows]
    assert texts and not any(re.search(PATTERNS["email"], text) for text in texts)
