"""Language-model scores by stupid backoff.

The corpus is its own model: hash-partitioned tables count every n-gram of all
documents, the n-grams of each block of documents are looked up in them, and
the scores are summed per document.  An n-gram seen once was seen only in the
text being scored and says nothing, so it backs off to the shorter one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from albaran.llm.blocks import Block, answered, corpus_totals, key_ranges, pack_documents, runs, word_hashes
from albaran.llm.text import documents

ORDER = 3
BACKOFF = 0.4
#: Longer n-grams count from so many occurrences in the corpus.
SEEN = 2
#: Bits of an n-gram's key beyond those that number all n-grams of the corpus:
#: fewer than one in a million n-grams shares its count with another.
SPARE_BITS = 20


def key_bits(ngrams: int) -> int:
    """Bits of the keys in a corpus of so many n-grams; each one is a bit to send for every key of a block."""
    return min(64, max(48, ngrams.bit_length() + SPARE_BITS))


def ngram_keys(block: Block, order: int, bits: int = 64) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """(hash, first word) of the n-grams of each length, and each word's document.
    Hashes keep their upper ``bits``."""
    words, doc = word_hashes(block)
    found = [runs(words, doc, n) for n in range(1, order + 1)]
    low = np.uint64(64 - bits)
    return [(h >> low << low, at) for h, at in found], doc


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """doc_id, n_words, log_score (sum of natural logs) and mean_log_score.

    The score of a word is count(context, word) / count(context) for the longest
    context of up to ``order`` - 1 words with which it was seen twice or more,
    times ``backoff`` for each word dropped from the context; alone, its share of
    all words. Documents without words score 0 with a null mean. Repeated rows
    are counted and scored as often as they occur.
    """
    blocks = pack_documents(docs)
    words = blocks.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict({"n": [len(word_hashes(b)[0])]}) for batch in batches for b in Block.rows(batch)
        ),
        "n long",
    )
    corpus_words = max(1, words.groupBy().sum("n").head()[0] or 0)
    bits = key_bits(order * corpus_words)

    def keys(block: Block):
        grams, _ = ngram_keys(block, order, bits)
        return np.unique(np.concatenate([h for h, _ in grams]), return_counts=True)

    def work(block: Block, total: np.ndarray) -> pa.Table:
        grams, doc = ngram_keys(block, order, bits)
        key = np.unique(np.concatenate([h for h, _ in grams]))
        counts = [total[np.searchsorted(key, h)].astype(float) for h, _ in grams]
        log = np.log(np.maximum(1, counts[0]) / corpus_words)
        for n in range(2, order + 1):
            first, count = grams[n - 1][1], counts[n - 1]
            context = np.zeros(len(doc))
            context[grams[n - 2][1]] = counts[n - 2]
            last = first + n - 1
            # words without a full context, at the start of a text, keep their shorter one
            log[last] = np.where(
                count >= SEEN, np.log(np.maximum(1, count) / np.maximum(1, context[first])), log[last] + np.log(backoff)
            )
        size = np.bincount(doc, minlength=len(block.ids))
        score = np.bincount(doc, log, len(block.ids))
        return pa.table({
            "doc_id": pa.array(block.ids, pa.int64()),
            "n_words": pa.array(size, pa.int64()),
            "log_score": pa.array(score, pa.float64()),
            "mean_log_score": pa.array(score / np.maximum(1, size), pa.float64(), mask=size == 0),
        })

    totals = corpus_totals(blocks, keys, key_ranges(blocks, order), bits=bits)
    return answered(blocks, totals, work, "doc_id long, n_words long, log_score double, mean_log_score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff score of every document under the counts of all documents."""
    return score_documents(documents(spark, folder).select("doc_id", "text"))
