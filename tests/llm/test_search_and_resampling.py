"""Lexical search and importance resampling against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from albaran.llm import importance, lexical_search
from albaran.llm.words import words

SCHEMA = "doc_id long, text string, score string, rank int, weight string"


def plain_words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = Random(3)
    vocabulary = ["".join(pick.choice("aeiÉñßoustrn") for _ in range(pick.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(vocabulary[int(300 * pick.random() ** 3)] for _ in range(n))
    out = {k: prose(pick.randint(1, 120)) for k in range(300)}
    out |= {k: out[5] for k in range(300, 330)}  # copies: equal scores
    return out | {400: None, 401: "", 402: "--- !", 403: "É \u0085x'Y z9", 404: prose(50_000), 405: "A" * 9000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, v, "clash", 1, "clash") for k, v in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def test_words_do_not_depend_on_the_pieces(texts):
    for text in texts.values():
        for piece in (1, 50, 1 << 20):
            assert [w.decode() for run in words(text, piece) for w in run] == plain_words(text)


def plain_search(texts, asked, k):
    held = {d: Counter(plain_words(t)) for d, t in texts.items()}
    n = sum(1 for c in held.values() if c)
    total = sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * m + 1))) for t, m in df.items()}
    scores = []
    for d, c in held.items():
        m = 10 + 90 * c.total() * n // total
        score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(plain_words(asked)) if t in c)
        scores += [(-score, d)] if score else []
    return [(i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]


def test_search_finds_the_best_documents(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "SET_TERMS", 60)
    asked = {i: texts[i] for i in range(0, 300, 25)} | {900: None, 901: "?", 902: "unheard-of", 903: texts[404], 904: texts[5]}
    items = spark.createDataFrame([(k, v, 0) for k, v in asked.items()], "item_id long, text string, doc_id int")
    for k in (1, 10):
        found = {(r.item_id, r.rank, r.doc_id, r.score) for r in lexical_search.search(docs, items, k).collect()}
        assert found == {(i, *row) for i, text in asked.items() for row in plain_search(texts, text, k)}
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    twice = items.where("item_id = 0").union(items.where("item_id = 0"))
    assert lexical_search.search(docs, twice).count() == 20


def test_bounds_hold_and_skip():
    """Pair bounds lie between the true best score and the sum of single maxima,
    and the best documents are found whatever is skipped."""
    pick = np.random.default_rng(1)
    size, terms = 400, 9
    table = np.where(pick.random((terms, size)) < 0.3, pick.integers(1, 100, (terms, size)), 0)
    term, owner = np.nonzero(table)
    block = lexical_search.Block([1] * size, term, owner, table[term, owner], 10)
    bounds = block.bounds(list(range(terms)))
    singles = np.concatenate([[0], table.max(axis=1).cumsum()])
    for n in range(terms + 1):
        assert table[:n].sum(axis=0).max(initial=0) <= bounds[n] <= singles[n]
    assert bounds[-1] < singles[-1]
    docs, scores = block.best(list(range(terms)))
    total = table.sum(axis=0)
    least = np.sort(total)[-10]
    assert dict(zip(docs, scores)) == {d: total[d] for d in np.flatnonzero(total >= least)}


def test_resampling_draws_the_likeliest(spark, docs, texts):
    target = [texts[5], texts[7], None]

    def features(text):
        own = plain_words(text)
        return len(own), [crc32(x.encode()) % 10000 for x in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]

    own = {k: features(t) for k, t in texts.items()}
    s, t = Counter(b for _, x in own.values() for b in x), Counter(b for x in target for b in features(x)[1])
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)
    ]
    want = {}
    for k, (_, x) in own.items():
        weight = sum(gain[b] for b in x) // len(x) if x else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        want[k] = [len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = sorted((-want[k][2], k) for k, (n, _) in own.items() if n >= 20)
    for rank, (_, k) in enumerate(long_enough[: len(long_enough) * 25 // 100], 1):
        want[k][3] = rank
    found = importance.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found.collect()} == want
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert importance.resample(docs, docs.limit(0)).count() == len(texts)
    assert importance.features(texts[404], 100) == importance.features(texts[404])
