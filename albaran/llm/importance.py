"""Resampling of a corpus towards the distribution of target texts.

Words and pairs of words fall into hashed buckets, counted over the whole corpus
and over the target. A bucket's gain is the logarithm of how much commoner it is
in the target; a document's weight is the mean gain of its features. Documents
are drawn without replacement by weight plus noise (the Gumbel top-k trick), so
that likely ones come first while unlikely ones keep a chance.

Weights and noise are whole thousandths, so every run gives the same ranks.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain, repeat
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from albaran.llm.text import documents
from albaran.llm.words import PIECE_BYTES, words
from albaran.session import checkpointed

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
PERCENT = 25
SEED = 7


def features(text: str | None, piece: int = PIECE_BYTES) -> tuple[int, Counter]:
    """Number of words, and how many words and pairs fall into each bucket.

    The checksum of a pair continues that of its first word, so no pair is ever
    put together as a string.
    """
    n, found, before = 0, Counter(), None
    for run in words(text, piece):
        ones = list(map(crc32, run))
        blanks = list(map(crc32, repeat(b" "), ones))
        first = [] if before is None else [crc32(run[0], before)]
        found.update(x % BUCKETS for x in chain(ones, first, map(crc32, run[1:], blanks)))
        n, before = n + len(run), blanks[-1]
    return n, found


def bucket_counts(docs: DataFrame) -> list[int]:
    """Features of all texts in each bucket. Each task sends one row per bucket."""

    def run(batches):
        total = Counter()
        for batch in batches:
            for text in batch.column("text"):
                total.update(features(text.as_py())[1])
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {r["bucket"]: r["n"] for r in sums.collect()}  # BUCKETS rows at most
    return [found.get(b, 0) for b in range(BUCKETS)]


def gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in target and corpus, each count raised by one."""
    s, t = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return [math.floor(1000 * math.log(((b + 1) * s) / ((a + 1) * t))) for a, b in zip(corpus, target)]


def weigh(docs: DataFrame, gain: list[int]) -> DataFrame:
    """The given columns but ``text``, with ``n_words``, ``n_features`` and ``weight``
    (0 without features). Columns of these names in the input are replaced."""
    kept = docs.drop("text", "n_words", "n_features", "weight")

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n, found = features(text.as_py())
                size = found.total()
                rows.append((n, size, sum(gain[b] * k for b, k in found.items()) // size if size else 0))
            more = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            own = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*own, *more], [*batch.schema.names[:-1], "n_words", "n_features", "weight"])

    added = [F.lit(0).cast("long").alias(c) for c in ("n_words", "n_features", "weight")]
    return docs.select(*kept.columns, "text").mapInArrow(run, kept.select("*", *added).schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Weights of all documents, and the ranks of those drawn.

    ``docs`` has doc_id and text, ``target`` text. Returned: doc_id, n_words,
    n_features, weight, score (weight plus noise) and rank, from 1 by falling
    score and then doc_id; null for documents not drawn. ``percent`` of the
    documents with at least MIN_WORDS words are drawn, rounded down.

    Null and empty texts have no features and weight 0; texts of any length are
    read whole, in pieces. Noise depends on seed and doc_id alone: rows that
    repeat a doc_id share it, and a null doc_id counts as an empty one. An empty
    corpus gives no rows; an empty target, weights against an even spread.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = checkpointed(
        weigh(docs.select("doc_id", "text"), gain).select("*", (F.col("weight") + noise).cast("long").alias("score"))
    )
    long_enough = F.col("n_words") >= MIN_WORDS
    # Scores are whole numbers within about 100,000 of zero whatever the input's
    # size, so one task can add up their counts and all tasks can hold them.
    ahead = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = scored.where(long_enough).groupBy("score").count().select(
        "score",
        F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("above"),
        F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    place = F.row_number().over(Window.partitionBy("score", long_enough).orderBy("doc_id"))
    rank = F.when(long_enough, F.col("above") + place)
    return (
        scored.join(F.broadcast(above), "score", "left")
        .select("*", rank.alias("place"))
        .select(
            "doc_id", "n_words", "n_features", "weight", "score",
            F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long").alias("rank"),
        )
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, by likeness to the benchmark texts."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return resample(documents(spark, folder), target).select("doc_id", "n_features", "weight", "score", "rank")
