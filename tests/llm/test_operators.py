"""Every corpus operator against a plain version of itself, on made-up rows with
odd ones among them: null and empty texts, ties, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from albaran.llm import (
    byte_bpe, components, exact_dedup, language_id, lm_scoring, mixing, near_dedup, quality_rules, sharding,
    suffix_dedup, toxicity,
)
from albaran.llm.blocks import Block, pack_numbers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, row int"


def prose(pick: Random, words: int) -> str:
    return " ".join("".join(pick.choice("aeioustrnml") for _ in range(pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = Random(7)
    own = [prose(pick, pick.randint(40, 200)) for _ in range(40)]
    shared = prose(pick, 30)
    out = dict(enumerate(own))
    out[40] = own[3].replace(" ", "\n ")  # equal without white space, and longer
    out[41], out[42] = own[5], own[5]
    out[43] = own[6] + " tail"
    out[44], out[45] = own[7][:100] + shared + own[8][:60], shared + "é🙂" * 30
    out |= {46: None, 47: "", 48: " \n", 49: "a", 50: "one two", 51: "ab" * 4000, 52: prose(pick, 9000)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, v, None if k % 9 == 0 else "xx", None if k % 7 == 0 else f"s{k % 3}", "clash", 1) for k, v in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_backoff_scores(docs, texts, nothing):
    words = {k: WORD.findall(v or "") for k, v in texts.items()}
    seen = Counter(tuple(w[i : i + n]) for w in words.values() for n in (1, 2, 3) for i in range(len(w) - n + 1))
    total = sum(map(len, words.values()))

    def share(run: tuple[str, ...]) -> float:
        if len(run) == 1:
            return seen[run] / total
        return seen[run] / seen[run[:-1]] if seen[run] > 1 else 0.4 * share(run[1:])

    for order, scored in (2, lm_scoring.score_documents(docs, 2)), (3, lm_scoring.score_documents(docs)):
        for row in scored.collect():
            w = words[row.doc_id]
            score = sum(math.log(share(tuple(w[max(0, i - order + 1) : i + 1]))) for i in range(len(w)))
            assert row.n_words == len(w) and math.isclose(row.log_score, score, rel_tol=1e-9, abs_tol=1e-9)
    assert lm_scoring.score_documents(nothing).count() == 0


def test_ngram_keys_are_as_long_as_the_corpus_needs():
    words = prose(Random(3), 60_000).split()
    text = " ".join(words).encode()
    block = Block(0, [1], np.array([len(text)]), zstandard.compress(text + b"\n"))
    bits = lm_scoring.key_bits(3 * len(words))
    assert lm_scoring.key_bits(2**40) - 40 > lm_scoring.SPARE_BITS and lm_scoring.key_bits(2**60) == 64
    grams, _ = lm_scoring.ngram_keys(block, 3, bits)
    assert [len(np.unique(h)) for h, _ in grams] == [len(set(zip(*(words[i:] for i in range(n))))) for n in (1, 2, 3)]
    key = np.unique(np.concatenate([h for h, _ in grams]))
    sent = pack_numbers(np.diff(key >> np.uint64(64 - bits), prepend=np.uint64(0)))
    assert len(zstandard.compress(sent)) < 5 * len(key)


def test_encoder_takes_few_rows_at_a_time():
    rows = pa.RecordBatch.from_pydict({"n": range(60), "text": [None, "", *["é" * 50_000] * 57, "é" * 900_000]})
    parts = list(byte_bpe._slices(rows))
    assert pa.Table.from_batches(parts).to_pylist() == rows.to_pylist()
    assert max(part.num_rows for part in parts) <= 7
    assert [part.num_rows for part in byte_bpe._slices(rows.slice(0, 0))] == [0]


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), lambda t: F.length(t).cast("string")])
def test_exact_copies_even_when_digests_clash(docs, texts, nothing, digest):
    groups: dict[str, list[int]] = {}
    for k, v in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", v or ""), []).append(k)
    want = {}
    for ids in groups.values():
        keep = min(ids, key=lambda k: (-len(texts[k] or ""), k))
        want |= {k: (keep, len(ids), k == keep) for k in ids}
    got = exact_dedup.mark_copies(docs, digest).select("doc.doc_id", "keep_id", "group_size", "kept").collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == want and len(got) == len(texts)
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")], "doc_id long, text string")
    assert [r.kept for r in exact_dedup.mark_copies(rows).collect()].count(True) == 1


def test_tokens_match_the_rank_files_own_encoder(docs, texts, nothing):
    import tiktoken

    vocabulary = byte_bpe.rank_file()
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    plain = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(vocabulary.splitlines()), special_tokens={}
    )
    for row in byte_bpe.encode_checked(docs, vocabulary).collect():
        assert row.ids == plain.encode_ordinary(texts[row.doc_id] or "")
    for row in byte_bpe.round_trip(docs, vocabulary).collect():
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
    assert byte_bpe.round_trip(nothing, vocabulary).count() == 0
    pick, pieces = Random(2), ["a", "é", "日本", "🙂", " ", "  ", "\n", "\t", "'s", "--", ".", "12", " ", "\x1c", "́"]
    odd = ["".join(pick.choice(pieces) * pick.choice([1, 1, 3]) for _ in range(pick.randint(0, 12))) for _ in range(3000)]
    codec = byte_bpe.codec(vocabulary)
    assert [x.tolist() for x in codec.ids(odd)] == [plain.encode_ordinary(x) for x in odd]


def test_spans_cover_split_characters(spark):
    row = byte_bpe.encode_with_spans(spark.createDataFrame([(1, "a🙂b")], "doc_id long, text string"), byte_bpe.rank_file()).head()
    assert row.starts[0] == 0 and max(row.ends) == 3 and all(b - a <= 1 for a, b in zip(row.starts, row.ends))


def test_mix_meets_its_targets(docs, texts, nothing):
    size = {k: len(WORD.findall(v or "")) for k, v in texts.items()}
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = docs.select(F.col("doc_id").alias("row"), F.col("doc_id").alias("id"), "source", mixing.word_count("text").alias("size"))
    plan = mixing.mix(rows, block_words=500).collect()
    total = Counter()
    for k, s in source.items():
        total[s] += size[k]
    names = sorted((s for s in total if s), key=str) + [None]
    weight = dict(zip(names, (3, 1, 2, 3)))
    target, left, open_ = {}, 1.5 * sum(size.values()), set(names)
    while open_:  # deal by weight, fix the sources above their cap, deal the rest again
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 2 * total[s]}
        target |= {s: 2.0 * total[s] if s in over else weight[s] * level for s in (over or open_)}
        left, open_ = left - sum(2 * total[s] for s in over), open_ - over if over else set()
    taken = Counter()
    for r in plan:
        assert r.size == size[r.id] and r.taken <= 2 * r.size and math.isclose(r.target, target[source[r.id]])
        taken[source[r.id]] += r.taken
        assert len(r.shards) == (r.passes if r.size else 0) + (r.cut > 0)
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert sorted(plan) == sorted(mixing.mix(rows, block_words=500).collect())
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == taken.total()
    assert mixing.mixed_texts(nothing).count() == 0


def test_every_shard_holds_the_mix(spark):
    rows = spark.range(6000).selectExpr("id % 3 as row", "id", "concat('s', id % 3) as source", "100L as size")
    takes = mixing.mix(rows).select("row", F.explode("shards").alias("shard")).groupBy("row", "shard").count().collect()
    mean = {s: sum(r["count"] for r in takes if r.row == s) / 16 for s in range(3)}
    assert len(takes) == 3 * 16 and all(0.5 < r["count"] / mean[r.row] < 1.5 for r in takes)


def test_hypergeometric_draws_have_the_right_mean(spark):
    u = (F.col("id") + 0.5) / 2000
    got = spark.range(2000).select(mixing.hypergeometric(F.lit(30), F.lit(100), F.lit(40), u).alias("x"))
    row = got.agg(F.avg("x").alias("m"), F.var_pop("x").alias("v"), F.max("x").alias("top")).head()
    assert abs(row.m - 12) < 0.05 and abs(row.v - 40 * 0.3 * 0.7 * 60 / 99) < 0.1 and row.top <= 30


def test_suffixes_are_sorted():
    pick = Random(1)
    for _ in range(150):
        s = bytes(pick.choice(b"ab\xffc"[: pick.randint(1, 4)]) for _ in range(pick.randint(1, 90)))
        order = suffix_dedup.suffix_array(np.frombuffer(s, np.uint8)).tolist()
        assert sorted(order) == list(range(len(s)))
        assert [s[i : i + 50] for i in order] == sorted(s[i : i + 50] for i in range(len(s)))


def test_repeated_passages_go(docs, texts, nothing):
    seen: set[bytes] = set()
    want = {}
    for k, v in sorted(texts.items()):
        raw = (v or "").encode()
        windows = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for i, x in enumerate(windows):
            if x in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        want[k] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), kept)
    for crowd in suffix_dedup.CROWD, 2:
        got = suffix_dedup.remove_repeats(docs, crowd).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_a_passage_with_many_endings_is_spread(spark):
    pick = Random(9)
    passage = prose(pick, 30)
    rows = [(i, passage + prose(pick, 20)) for i in range(600)]
    blocks = suffix_dedup.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4096)
    sent = suffix_dedup.repeated_strips(blocks, 16, crowd=100).where("length(text) > 0")
    windows = [r.n for r in sent.groupBy("range").agg(F.sum(F.length("sizes")).alias("n")).collect()]
    assert len(windows) == 16 and max(windows) < 0.2 * sum(windows)


def test_near_copies_share_a_class(spark, nothing):
    pick = Random(5)
    base = [prose(pick, 300).split() for _ in range(30)]
    rows = [(i, " ".join(w)) for i, w in enumerate(base)]
    for i in range(10):
        for n in range(3):
            edited = list(base[i])
            edited[pick.randrange(300)] = f"new{n}"
            rows.append((100 + 3 * i + n, " ".join(edited)))
    rows += [(500, None), (501, ""), (502, "hi you"), (503, "hi you"), (504, " ".join(base[20][:150]))]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[100 + 3 * i + n] == i for i in range(10) for n in range(3))
    assert all(got[i] == i for i in [*range(30), 500, 501, 502, 504]) and got[503] == 502
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_copies_meet_an_original_that_comes_late(spark):
    pick = Random(8)
    original = prose(pick, 300).split()
    rows = []
    for i in range(300):  # 0.84 like the original, 0.72 like each other
        edited = list(original)
        for at in range(pick.randrange(50), 300, 60):
            edited[at] = f"new{i}x{at}"
        rows.append((i, " ".join(edited)))
    rows.append((300, " ".join(original)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {0}

    # all in one bucket, without a first document that the others were compared with
    signed = near_dedup.signatures(docs)
    bucket = signed.select(F.lit(1).cast("long").alias("key"), "node")
    alone = signed.selectExpr("node", "node as root")
    found = near_dedup.links_within(bucket, signed, alone, near_dedup.SIMILARITY, cell=40)
    joined = components.components(found).collect()
    assert len(joined) == 301 and len({r.root for r in joined}) == 1


def test_near_copies_go_by_row(spark):
    pick = Random(10)
    first, second, other = prose(pick, 200), prose(pick, 200), prose(pick, 200)
    rows = [(1, first), (2, first + " end"), (2, other), (None, second), (None, second + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert len(kept) == 3 and set(kept) == {(1, first), (2, other), (None, second)}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_quality_counts(spark, docs, texts, nothing):
    more = {900: "a b c a b c d\n\nx y\nx y\n a b c #|", 901: "the cat is on the mat\n" * 12}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    for r in quality_rules.judge(rows).collect():
        text = (texts | more)[r.doc_id] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.kept and r.base_failed)
    assert quality_rules.judge(nothing).count() == 0


def test_toxicity_generalises_to_misspelt_words():
    pick = Random(3)  # made-up insults in made-up prose
    texts = [prose(pick, 60) + (" grumblord" if i % 4 == 0 else "") + " " + prose(pick, 20) for i in range(600)]
    model = toxicity.train(texts[:400], np.array([i % 4 == 0 for i in range(400)]))
    found = model.score(texts[400:]) >= 0.5
    assert np.mean(found == np.array([i % 4 == 0 for i in range(400, 600)])) > 0.95
    assert model.score([prose(pick, 60) + " grumblordd"])[0] > model.score([prose(pick, 60)])[0]
    assert 0 <= model.score([""])[0] <= 1 and toxicity.train([], np.array([])).score(["x"])[0] == 0.5


def test_languages(spark, nothing):
    pick = Random(6)
    word = {"one": "aeiou" * 2 + "ln", "two": "kztrpg" + "ao"}
    text = lambda lang: " ".join("".join(pick.choice(word[lang]) for _ in range(5)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(80) for lang in word]
    rows += [(900, None, "one"), (901, "12 !", None), (902, text("one"), None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn(labelled.where("doc_id < 60"))
    got = language_id.identify(labelled, profiles).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 100)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id >= 900} == {900: "und", 901: "und", 902: "one"}
    assert all(0 <= r.score <= 1 for r in got)
    assert language_id.identify(labelled, language_id.learn(nothing)).where("lang_pred != 'und'").count() == 0


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == rows[:2]


def test_smallest_capacity():
    pick = Random(8)
    for _ in range(200):
        sizes, shards = [pick.randint(1, 30) for _ in range(pick.randint(1, 12))], pick.randint(1, 5)
        capacity, shard = sharding.smallest_capacity(np.array(sizes), shards)

        def runs(limit):
            count, room = 1, limit
            for x in sizes:
                count, room = (count, room - x) if x <= room else (count + 1, limit - x)
            return count

        best = next(c for c in range(max(sizes), sum(sizes) + 1) if runs(c) <= shards)
        assert capacity == best and (np.diff(shard) >= 0).all() and 0 <= shard.min() and shard.max() < shards
        assert max(np.bincount(shard, sizes)) <= best


def test_shards_hold_equal_texts_together(docs, texts, nothing):
    got = sharding.assign_shards(docs, 5, carry=["doc_id"]).select("row.doc_id", "size", "shard", "slot").collect()
    assert {r.doc_id: r.size for r in got} == {k: len((v or "").encode()) + 16 for k, v in texts.items()}
    place = {r.doc_id: r.shard for r in got}
    assert place[5] == place[41] == place[42] and place[46] == place[47]
    for shard in set(place.values()):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(list(place.values()).count(shard)))
    assert sharding.assign_shards(nothing, 5, carry=["doc_id"]).count() == 0
