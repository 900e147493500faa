"""Language identification by rank-order profiles.

A language's profile ranks its most frequent character n-grams.  A document is
profiled the same way, and goes to the language whose ranks are least out of
place with its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from albaran.llm.char_ngrams import codes, groups, ngrams
from albaran.llm.text import documents

#: N-grams of one to three characters; the most frequent ones of a profile.
LENGTHS = (1, 2, 3)
PROFILE = 400
UNKNOWN = "und"


def counted(texts: list[str], owners: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, n-gram and count of each n-gram of each owner; a text owns itself
    unless ``owners`` says otherwise."""
    code, owner = codes(texts)
    parts = [ngrams(code, owner, n) for n in LENGTHS]
    gram, text = (np.concatenate(x) for x in zip(*parts))
    own = text if owners is None else owners[text]
    both = np.sort((own.astype(np.uint64) << np.uint64(32)) | gram)
    if not len(both):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
    found = both[first]
    return (
        (found >> np.uint64(32)).astype(np.int64),
        (found & np.uint64(0xFFFFFFFF)).astype(np.int64),
        np.diff(np.append(first, len(both))),
    )


@dataclass(frozen=True)
class Profiles:
    """``ranks[language, i]``: place of ``grams[i]`` in the language's profile,
    or ``PROFILE`` where it is missing."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def learn(labelled: DataFrame) -> Profiles:
    """Profiles from all rows of (text, lang). Rows without a language or text
    teach nothing. Only the profiles reach the driver: 400 rows a language."""

    def count(batches):
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            names = sorted(set(langs))
            index = np.array([names.index(x) for x in langs], np.int64)
            for first, texts in groups(batch.column("text").to_pylist()):
                own, gram, n = counted(texts, index[first : first + len(texts)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()).take(pa.array(own)), pa.array(gram), pa.array(n)], ["lang", "gram", "n"]
                )

    counts = (
        labelled.where("lang is not null and text is not null")
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE).collect()
    languages = sorted({r["lang"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], np.int64))
    ranks = np.full((len(languages), len(grams)), PROFILE, np.int64)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["rank"]
    return Profiles(languages, grams, ranks)


def nearest(texts: list[str], profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's language (-1: none) and its score, 1 for a profile
    in perfect order and 0 for one that shares nothing. Ties: first by name."""
    own, gram, n = counted(texts)
    order = np.lexsort((gram, -n, own))
    own, gram = own[order], gram[order]
    rank = np.arange(len(own)) - np.searchsorted(own, own, side="left")
    top = rank < PROFILE
    own, gram, rank = own[top], gram[top], rank[top]
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if not len(profiles.languages) or not len(own):
        return best, score
    at = np.minimum(np.searchsorted(profiles.grams, gram), len(profiles.grams) - 1)
    known = profiles.grams[at] == gram
    away = np.stack([
        np.bincount(own, np.where(known & (r[at] < PROFILE), np.abs(r[at] - rank), PROFILE), len(texts))
        for r in profiles.ranks
    ])
    size = np.bincount(own, minlength=len(texts))
    best = np.where(size > 0, away.argmin(axis=0), -1)
    return best, np.where(size > 0, np.maximum(0, 1 - away.min(axis=0) / np.maximum(1, size * PROFILE)), 0.0)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The given columns with ``lang_pred`` and ``score``. Texts that are null
    or have no letter are ``und`` with score 0."""
    names = pa.array([*profiles.languages, UNKNOWN])

    docs = docs.drop("lang_pred", "score")

    def run(batches):
        for batch in batches:
            found = [nearest(texts, profiles) for _, texts in groups(batch.column("text").to_pylist())]
            best, score = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(best % len(names))), pa.array(score)],
                [*batch.schema.names, "lang_pred", "score"],
            )

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(run, schema)


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds of the labelled
    documents that are not held out."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    profiles = learn(docs.where(~held_out))
    rows = identify(docs.select("doc_id", "text"), profiles)
    return rows.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
