"""Toxicity: averaged subword embeddings under a linear softmax.

Every word adds the vectors of its character n-grams; a document is their
average, and a softmax layer over it gives the probability that it is toxic.
Vectors and layer are trained together.  Misspelt or unseen words share most of
their n-grams with known ones.

Because the layer is linear, a trained model collapses to one number for each
n-gram, so scoring a text is a table look-up and an average.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from albaran.llm.char_ngrams import codes, groups, ngrams
from albaran.llm.text import documents, filled
from albaran.session import checkpointed

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 18
#: The classifier is fitted on at most so many labelled documents, the first by
#: a hash of their ids: enough for its few thousand informative n-grams, and a
#: fixed load on the driver however many labels there are.
TRAINING_ROWS = 4000
#: N-grams that get a vector: those whose presence tells most about the label.
FEATURES = 3000
#: Chi-squared from which an association is no accident among 100,000 n-grams.
SIGNIFICANT = 20


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of each character n-gram inside a word."""
    code, owner = codes(texts)
    parts = [ngrams(code, owner, n, inside=True) for n in LENGTHS]
    gram, text = (np.concatenate(x) for x in zip(*parts))
    return (gram % BUCKETS).astype(np.int64), text


@dataclass(frozen=True)
class Model:
    """``weight[b]``: what n-gram bucket b adds to the log odds of toxic,
    averaged over a text's n-grams; ``bias``: log odds of a text without any."""

    weight: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        bucket, text = subwords(texts)
        total = np.bincount(text, self.weight[bucket], len(texts))
        size = np.bincount(text, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(1, size), -30, 30)))


def _informative(doc: np.ndarray, bucket: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Buckets with the largest chi-squared between presence and label."""
    rows, positive = len(toxic), toxic.sum()
    held = np.bincount(bucket, minlength=BUCKETS)
    hits = np.bincount(bucket, toxic[doc], BUCKETS)
    expected = held * positive / rows
    variance = expected * (1 - positive / rows) * (1 - held / rows)
    chi = np.where(held >= 3, (hits - expected) ** 2 / np.maximum(variance, 1e-9), 0)
    best = np.argsort(-chi, kind="stable")[:FEATURES]
    return np.sort(best[chi[best] >= SIGNIFICANT])


def train(texts: list[str], toxic: np.ndarray, size: int = 8, epochs: int = 60, seed: int = 3) -> Model:
    """Fit vectors and layer by Adam on the mean log loss.

    Only the n-grams most associated with the label, by chi-squared over the
    documents that hold them, get vectors; the rest add nothing.
    Without both labels the model gives the (smoothed) share of toxic texts.
    """
    toxic = np.asarray(toxic, float)
    bias = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    weight = np.zeros(BUCKETS, np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return Model(weight, bias)
    docs, buckets, shares = [], [], []
    for first, run in groups(texts):
        bucket, text = subwords(run)
        both, n = np.unique(text * BUCKETS + bucket, return_counts=True)
        docs.append(both // BUCKETS + first)
        buckets.append(both % BUCKETS)
        shares.append(n / np.bincount(text, minlength=len(run))[both // BUCKETS])
    doc, bucket, share = (np.concatenate(x) for x in (docs, buckets, shares))
    used = _informative(doc, bucket, toxic)
    kept = np.isin(bucket, used)
    doc, share, column = doc[kept], 100 * share[kept], np.searchsorted(used, bucket[kept])

    rng = np.random.default_rng(seed)
    vectors, layer = rng.normal(0, 0.1, (len(used), size)), rng.normal(0, 1, (size, 2))
    offset = np.array([0.0, bias])
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, layer, offset)]
    target = np.stack([1 - toxic, toxic], axis=1)
    for step in range(1, epochs + 1):
        bags = np.stack([np.bincount(doc, share * vectors[column, k], len(texts)) for k in range(size)], axis=1)
        logits = bags @ layer + offset
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - target) / len(texts)
        back = error @ layer.T
        slopes = [
            np.stack([np.bincount(column, share * back[doc, k], len(used)) for k in range(size)], axis=1),
            bags.T @ error,
            error.sum(axis=0),
        ]
        for value, slope, (mean, square) in zip((vectors, layer, offset), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    odds = layer[:, 1] - layer[:, 0]
    weight[used] = 100 * (vectors @ odds)
    return Model(weight, float(offset[1] - offset[0]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Train on up to ``rows`` documents (doc_id, text) that ``labels`` (doc_id,
    toxic) marks; null labels and labels of other documents teach nothing.

    Labels and ids are matched first: only the texts chosen are read.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("toxic is not null").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    first = known.select("*", order.alias("h")).orderBy("h", "doc_id", "toxic").limit(rows).drop("h")
    # ``rows`` ids and labels at most
    chosen = docs.select("doc_id", filled("text").alias("text")).join(F.broadcast(checkpointed(first)), "doc_id")
    found = chosen.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending"), ("toxic", "ascending")])
    return train(found.column("text").to_pylist(), found.column("toxic").to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The given columns with ``score``; null and empty texts get the share of
    toxic documents seen in training."""

    docs = docs.drop("score")

    def run(batches):
        for batch in batches:
            found = [model.score(texts) for _, texts in groups(batch.column("text").to_pylist())]
            scores = np.concatenate(found) if found else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("score")).schema)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit(docs.where(~held_out), labels)
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
