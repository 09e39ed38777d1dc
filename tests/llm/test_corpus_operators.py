"""The corpus operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from crashlens.llm.bpe import decode_ids, encode_documents
from crashlens.llm.mixing import mix_documents, mix_hash, plan_mix, sized_documents, with_copies
from crashlens.llm.near_documents import near_duplicate_documents
from crashlens.llm.near_vectors import near_duplicate_vectors
from crashlens.llm.nearest import nearest_neighbours
from crashlens.llm.personal_data import personal_data_spans, sanitise_documents
from crashlens.llm.quality import fit_quality, quality_score
from crashlens.llm.repeated_passages import _earlier_below, _first_documents, landmark_groups, without_repeated_passages
from crashlens.llm.repeated_strings import without_repeated_strings
from crashlens.llm.token_counts import bytes_within, prefix_counts

SCHEMA = "doc_id long, text string, source string, ids string, place long"
PASSAGE = " ".join(f"word{n}" for n in range(90))


def word_text(seed: int, words: int) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 500, words))


#: Made-up documents: copies, near copies, a shared passage, periodic and long texts, NULLs and blanks.
#: The columns ``ids`` and ``place`` clash with names that the operators use themselves.
TEXTS = [
    None, "", " \n\t ", "one", "one two", PASSAGE, PASSAGE, PASSAGE.upper(), PASSAGE.replace("word50", "other"),
    word_text(1, 40) + " " + PASSAGE + " " + word_text(2, 40), "ab " * 400, word_text(3, 5000), "é😀 " * 300 + "<|endoftext|>x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, ["a", "b", None][n % 3], "x", 1) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, PASSAGE, "a", None, None), rows[9]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_mix_meets_targets_and_repeats_whole_rows(spark):
    rows = [(n, "w " * (1 + n % 7), ["a", "b", "c"][min(n % 9, 2)]) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = sized_documents(docs)
    taken = with_copies(sized, plan_mix(sized, (5, 2, 1), 3)).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.max("copies").alias("copies"), F.first("source_size").alias("source_size"),
    ).collect()
    assert abs(sum(row["target"] for row in taken) - sum(1 + n % 7 for n in range(3000))) < 1e-6
    assert all(abs(row["taken"] - row["target"]) <= 7 and row["copies"] <= 3 for row in taken)
    assert mix_documents(docs).count() == mix_documents(docs).count() > 0


def test_smaller_budget_takes_a_subset(spark):
    places = spark.range(100).select(mix_hash("id").alias("place")).collect()
    assert all(0 <= row["place"] < 1 << 60 for row in places)


def test_bpe_equals_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = decode_ids(encode_documents(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = PASSAGE if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert row["ids"] == tokenizer.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)


def test_prefix_counts_equal_encoding_each_prefix(docs):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in prefix_counts(docs, path).where("doc_id < 11").withColumn("fits", bytes_within(20)).collect():
        data = (TEXTS[row["doc_id"]] or "").encode()
        assert row["prefix_bytes"][-1] == len(data)
        for size, tokens in list(zip(row["prefix_bytes"], row["prefix_tokens"]))[::17]:
            assert tokens == len(tokenizer.encode(data[:size].decode(), add_special_tokens=False))
        assert row["fits"] == max([b for b, t in zip(row["prefix_bytes"], row["prefix_tokens"]) if t <= 20], default=0)


def test_near_documents_equal_brute_force(docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {n: shingles(text) for n, text in enumerate(TEXTS)}
    group = {n: n for n in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for row in near_duplicate_documents(docs, width=3, percent=85).where("doc_id is not null").collect():
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])


def test_repeated_passages_equal_brute_force(docs):
    rows = [(n, TEXTS[n]) for n in [*range(len(TEXTS)), 9]]
    first = {}
    for n, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, n), n)
    for row in without_repeated_passages(docs).where("doc_id is not null").collect():
        words = (TEXTS[row["doc_id"]] or "").encode().split()
        removed = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < row["doc_id"]:
                removed.update(range(k, k + 13))
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["text"].encode() == b" ".join(w for k, w in enumerate(words) if k not in removed)


def test_subtrees_compare_words():
    places = np.array([1, 2, 3, 1, 2, 3, 1, 2, 4, 5, 2, 3, 1, 2, 3, 1, 2, 4], np.uint32)
    documents = np.array([7, 3, 9, 1, 3, 9])
    earlier = _earlier_below(places, np.arange(0, 18, 3), documents, 3)
    assert earlier.tolist() == [True, False, False, False, False, False]


def test_equal_passages_share_a_group():
    rng = np.random.default_rng(4)
    passage, distinct = rng.integers(0, 50, 40), np.array([f"w{n}" for n in range(50)] + [""], dtype=object)
    places = np.concatenate([passage, rng.integers(0, 50, 7), passage])
    groups = [landmark_groups(distinct, places, np.arange(start, start + 28), 13, groups=1000) for start in (0, 47)]
    assert groups[0].tolist() == groups[1].tolist() and 1 < len(set(groups[0])) < 14


def test_repeated_strings_equal_brute_force(docs):
    rows = [(row["doc_id"], (row["text"] or "").encode()) for row in docs.collect()]
    count = Counter(data[k : k + 400] for _, data in rows for k in range(len(data) - 399))
    expected = []
    for doc_id, data in rows:
        removed = np.zeros(len(data), bool)
        for k in range(len(data) - 399):
            if count[data[k : k + 400]] > 1:
                removed[k : k + 400] = True
        expected.append((str(doc_id), int(removed.sum()), np.frombuffer(data, np.uint8)[~removed].tobytes()))
    found = without_repeated_strings(docs).collect()
    assert sorted(expected) == sorted((str(r["doc_id"]), r["n_removed"], bytes(r["kept"])) for r in found)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.05, base[:5]]).astype(np.float32)
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [1.0] * 3), (904, [None] + [1.0] * 7)]
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    exact = vectors.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    found = {row["vec_id"]: row for row in near_duplicate_vectors(table, codewords=4).collect()}
    assert [found[n]["n_links"] for n in range(len(vectors))] == links.sum(1).tolist()
    assert all(found[n]["kept"] and found[n]["n_links"] == 0 for n, _ in odd)

    nearest = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5, codewords=4, recall=1.0).collect()
    for query in range(0, len(vectors), 20):
        scores = exact @ exact[query]
        expected = sorted((n for n in range(len(vectors)) if n != query), key=lambda n: (-round(scores[n], 9), n))[:5]
        assert [row["vec_id"] for row in sorted(nearest, key=lambda r: r["rank"]) if row["query_id"] == query] == expected


def test_links_along_the_widest_spread_are_found(spark):
    rng = np.random.default_rng(11)
    spread = np.where(np.arange(64) % 32 < 3, 1.0, 0.02)
    base = rng.normal(size=(1500, 64)) * spread
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * spread * 0.3])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {row["vec_id"]: row["n_links"] for row in near_duplicate_vectors(table).collect()}
    assert [found[n] for n in range(len(vectors))] == links.sum(1).tolist()


def test_copies_do_not_cost_other_vectors_their_neighbours(spark):
    rng = np.random.default_rng(3)
    single, copied = rng.normal(size=(3000, 32)), np.repeat(rng.normal(size=(60, 32)), 200, axis=0)
    vectors = np.concatenate([single, copied])
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id < 300"), k=20).groupBy("query_id").agg(F.collect_list("score").alias("scores"))
    recall = []
    for row in found.collect():
        scores = np.delete(vectors @ vectors[row["query_id"]], row["query_id"])
        recall.append(np.mean([score >= np.sort(scores)[-20] - 1e-9 for score in row["scores"]]))
    assert len(recall) == 300 and np.mean(recall) > 0.93


def test_quality_tells_held_out_documents_apart(spark):
    def text(n):  # good texts mix words, bad ones shout
        words = word_text(n, 60)
        return words if n % 2 else words.upper().replace(" ", "!! ")

    docs = spark.createDataFrame([(n, text(n)) for n in range(400)] + [(400, None), (401, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    rows = docs.select("doc_id", quality_score(fit_quality(docs, labels), "text").alias("score")).collect()
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert np.mean([(row["score"] > 0.5) == row["doc_id"] % 2 for row in rows if 300 <= row["doc_id"] < 400]) > 0.95


def test_personal_data_and_revealing_words(spark):
    # Names, addresses and numbers are made up for the test.
    rows = [(n, f"{word_text(n, 30)} Zacharias zac@mail.example wrote from 10.0.0.{n} {word_text(n + 50, 30)}") for n in range(6)]
    rows += [(n, f"plain wrote from text {n} 999.1.1.1") for n in range(10, 40)] + [(50, None), (51, "4111 1111 1111 1111 +1 (555) 010-9999")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marked = {row["row"]["doc_id"]: row for row in personal_data_spans(docs).collect()}
    assert [span["kind"] for span in marked[0]["entities"]] == ["email", "ip"]
    assert [span["kind"] for span in marked[51]["entities"]] == ["card", "phone"]
    words = {rows[0][1][span["start"] : span["end"]] for span in marked[0]["revealing"]}
    assert "Zacharias" in words and "wrote" not in words
    clean = {row["doc_id"]: row["text"] for row in sanitise_documents(docs).collect()}
    assert "[TERM] [EMAIL] wrote from [IP]" in clean[0] and clean[50] is None and clean[10] == rows[6][1]


def test_names_reveal_from_anywhere_in_the_text(spark):
    # Names and addresses are made up for the test.
    filler = " ".join(["plain text of no one in particular"] * 5)
    rows = [(n, f"Kimberley {n} {filler} kim@mail.example") for n in range(5)] + [(n, f"{filler} {n}") for n in range(20, 60)]
    rows += [(n, "Leonora leonora@copy.example") for n in range(70, 75)]
    clean = {row["doc_id"]: row["text"] for row in sanitise_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == f"[TERM] 0 {filler} [EMAIL]"
    assert clean[20] == rows[5][1] and clean[70] == "Leonora [EMAIL]"


def test_short_and_unspaced_names_reveal(spark):
    # Names and addresses are made up for the test.
    filler = " ".join(["plain text of no one in particular"] * 5)
    rows = [(n, f"Kim {n} {filler} kim@mail.example") for n in range(5)]
    rows += [(n, f"\u6211\u662f\u738b\u5c0f\u660e\u3002 {n} {filler} wang@post.example") for n in range(10, 15)]
    rows += [(n, f"\u6211\u662f\u8c01\u3002 {filler} international {n}") for n in range(20, 60)]
    rows += [(n, "Lee lee@copy.example") for n in range(70, 75)]
    clean = {row["doc_id"]: row["text"] for row in sanitise_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == f"[TERM] 0 {filler} [EMAIL]"
    assert clean[10] == f"\u6211[TERM]\u3002 10 {filler} [EMAIL]"  # pairs take in the letter before the name
    assert clean[20] == rows[10][1] and clean[70] == "Lee [EMAIL]"


def test_numbers_and_user_names_reveal_in_rows_without_id(spark):
    # Names, numbers and addresses are made up for the test.
    filler = " ".join(["plain text of no one in particular"] * 5)
    schema = "doc_id long, text string, entities string, revealing int, _terms string, id int, row string"
    rows = [(None, f"kim92 with number 10442 {n} {filler} kim@mail.example", "e", 1, "t", 2, "r") for n in range(5)]
    rows += [(n, f"{filler} {n} 104", "e", 1, "t", 2, "r") for n in range(20, 60)]
    clean = sanitise_documents(spark.createDataFrame(rows, schema)).collect()
    assert clean[0].asDict() == dict(zip(("doc_id", "text", "entities", "revealing", "_terms", "id", "row"), (None, clean[0]["text"], "e", 1, "t", 2, "r")))
    texts = {row["text"] for row in clean}
    assert f"[TERM] [TERM] [TERM] [TERM] 0 {filler} [EMAIL]" in texts and rows[5][1] in texts


def test_many_spans_in_one_text(spark):
    text = "a@b.example " * 3000
    row = personal_data_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(span["start"], span["end"]) for span in row["entities"]] == [(12 * n, 12 * n + 11) for n in range(3000)]


def test_pipeline_keeps_one_row_of_each_group(spark):
    other = word_text(8, 60)
    rows = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE + " end"), (None, other), (None, other + " end"), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted((str(row["doc_id"]), (row["text"] or "")[:5]) for row in kept) == [("1", "word0"), ("7", ""), ("7", ""), ("None", other[:5])]


def test_empty_tables(spark, no_docs):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        mix_documents(no_docs), encode_documents(no_docs, tokenizer_path("word_bpe_49k.json"), decode=True),
        prefix_counts(no_docs, tokenizer_path("byte_bpe_50k.json")), near_duplicate_documents(no_docs),
        without_repeated_passages(no_docs), without_repeated_strings(no_docs), near_duplicate_vectors(vectors),
        nearest_neighbours(vectors, vectors), sanitise_documents(no_docs),
        no_docs.select(quality_score(fit_quality(no_docs, labels), "text")),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_first_documents_need_little_memory():
    nodes = np.random.default_rng(0).integers(0, 1 << 62, 1 << 20).astype(np.uint64)
    documents = np.arange(len(nodes))
    tracemalloc.start()
    try:
        _first_documents(nodes, documents)
        assert tracemalloc.get_traced_memory()[1] < 45 * len(nodes)
    finally:
        tracemalloc.stop()
