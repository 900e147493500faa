"""The runnable corpus jobs over a small made-up folder of documents and labels:
held-out accuracy, classes of near copies against all pairs, and the pipeline."""

from __future__ import annotations

import hashlib
import os
import re
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from albaran.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup, sharding, toxicity

# Made up: letters that two invented languages prefer, and words that mark toxic texts.
LETTERS = {"aa": "aeiourstnl", "bb": "äöükzwgfhe"}
TOXIC = ["grubbish", "snarkoid", "blighter"]


def words(pick: Random, lang: str, n: int) -> list[str]:
    return ["".join(pick.choice(LETTERS[lang]) for _ in range(pick.randint(2, 9))) for _ in range(n)]


def made_up_rows() -> list[tuple]:
    """doc_id, text, lang, source, toxic"""
    pick, rows = Random(5), []
    for i in range(400):
        lang = pick.choice(["aa", "bb"])
        text, toxic = words(pick, lang, pick.randint(60, 160)), int(i % 4 == 0)
        for at in pick.sample(range(len(text)), 12 if toxic else 0):
            text[at] = pick.choice(TOXIC)
        rows.append((i, " ".join(text), lang, f"s{i % 3}", toxic))
    for i in range(400, 440):  # near copies, one word changed, and exact copies
        text = rows[i - 400][1].split(" ")
        text[len(text) // 2] = "changed" if i % 2 else text[len(text) // 2]
        rows.append((i, " ".join(text), *rows[i - 400][2:]))
    return rows + [(500, None, "aa", None, 0), (501, "", None, "s1", 0), (502, "12 34 --", "bb", "s1", 0), (503, "ok", "aa", "s1", None)]


@pytest.fixture(scope="module")
def rows():
    return {r[0]: r for r in made_up_rows()}


def store(spark, rows, folder) -> str:
    table = spark.createDataFrame(list(rows), "doc_id long, text string, lang string, source string, toxic int")
    table.select("doc_id", "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars")).write.parquet(f"{folder}/documents.parquet")
    table.select("doc_id", "toxic").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    return store(spark, rows.values(), tmp_path_factory.mktemp("corpus"))


def remainder(doc_id: int, n: int) -> int:
    return crc32(str(doc_id).encode()) % n


def test_toxicity_is_learned_from_the_other_documents(spark, rows, folder, tmp_path):
    found = {r.doc_id: r for r in toxicity.scored_documents(spark, folder).collect()}
    assert set(found) == set(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert all(r.held_out == (remainder(k, 5) == 0) for k, r in found.items())
    unseen = [k for k, r in found.items() if r.held_out and rows[k][4] is not None]
    assert sum(found[k].predicted == rows[k][4] for k in unseen) >= 0.95 * len(unseen)
    # labels of held-out documents must not matter
    other = [(*r[:4], 1 - (r[4] or 0)) if remainder(r[0], 5) == 0 else r for r in rows.values()]
    again = toxicity.scored_documents(spark, store(spark, other, tmp_path / "flipped"))
    assert {r.doc_id: r.score for r in again.collect()} == {k: r.score for k, r in found.items()}


def test_languages_are_learned_from_the_other_documents(spark, rows, folder):
    found = {r.doc_id: r for r in language_id.identified_documents(spark, folder).collect()}
    assert set(found) == set(rows) and all(r.held_out == (remainder(k, 3) == 1) for k, r in found.items())
    unseen = [k for k, r in found.items() if r.held_out and k < 500]
    assert sum(found[k].lang_pred == rows[k][2] for k in unseen) >= 0.98 * len(unseen)
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (500, 501, 502))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    own = (text or "").split()
    return {tuple(own[i : i + 5]) for i in range(len(own) - 4)}


def test_near_copies_against_all_pairs(spark, rows, folder):
    bags = {k: shingles(r[1]) for k, r in rows.items()}
    parent = {k: k for k in rows}

    def root(k: int) -> int:
        return k if parent[k] == k else root(parent[k])

    for a in bags:
        for b in bags:
            if a < b and bags[a] and len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_dedup.classified_documents(spark, folder).collect()}
    want = {k: root(k) for k in rows}
    assert found == {k: (c, list(want.values()).count(c)) for k, c in want.items()}
    assert sum(k != c for k, c in want.items()) == 40


def test_one_row_stays_over_several_landings(spark, rows, tmp_path):
    docs = spark.createDataFrame([(k, r[1]) for k, r in rows.items()], "doc_id long, text string").coalesce(1)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for again in (1, 2):
        exact_dedup.land(docs, landing, lambda text: F.sha2(text, 256))
        groups = exact_dedup.absorb(spark, landing, state)
        stays = spark.read.parquet(landing).join(groups, "digest").groupBy("digest").agg(
            F.count_if(F.col("locator") == F.col("keep_at")).alias("stay"), F.first("group_size").alias("size"), F.count("*").alias("n")
        )
        assert stays.where("stay != 1 or size != n").isEmpty() and stays.agg(F.sum("n")).first()[0] == again * len(rows)


def test_digests_of_texts_ids_and_shards(spark, rows, folder):
    plain = {k: re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for k, r in rows.items()}
    found = exact_dedup.deduplicated_documents(spark, folder).collect()
    assert {r.doc_id: r.text_sha256 for r in found} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in plain.items()}
    assert sum(r.kept for r in found) == len(set(plain.values()))
    found = sharding.sharded_documents(spark, folder).collect()
    assert {r.doc_id: r.text_crc32 for r in found} == {k: crc32((r[1] or "").encode()) for k, r in rows.items()}
    assert {r.doc_id: r.size for r in found} == {k: len((r[1] or "").encode()) + 16 for k, r in rows.items()}
    found = mixing.mixed_documents(spark, folder).collect()
    assert {r.doc_id: r.size for r in found} == {k: len((r[1] or "").split()) for k, r in rows.items()}
    assert all(r.taken <= 2 * r.size for r in found)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_pipeline_from_documents_to_ids(spark, rows, folder):
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = kept.columns, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.columns == columns
        counts.append(kept.count())
    # without letters: 3; exact copies: 20; near copies: 20
    assert counts == [len(rows) - 3, len(rows) - 23, len(rows) - 43]
    done = corpus_pipeline.run(spark, folder)
    vocabulary = byte_bpe.codec(byte_bpe.rank_file())
    left = {r.text for r in kept.select("text").collect()}
    pieces = done.select("text", "ids", "n_tokens").collect()
    assert len(pieces) > 100 and all(len(r.ids) == r.n_tokens for r in pieces)
    assert all(vocabulary.decode(np.array(r.ids)) == r.text.encode() for r in pieces[:50])
    assert all(any(r.text in text for text in left) for r in pieces[:50])
