"""Ranked lexical search with bounds on pairs of terms.

A set of questions is run against all documents at once. First every document is
indexed: blocks of documents hold, for each term that a question uses, the
documents with the term and how often it occurs. Then each block is searched:

* impacts: what a term adds to a document's score, worked out once per block;
* pair lists: for terms that follow each other in a question, commonest first,
  the documents holding both, and the largest joint impact among them. Questions
  share the lists of common pairs;
* bounds: a question's terms are taken in pairs, and the pairs' bounds added up.
  This is tighter than adding each term's own maximum, as the best documents of
  two terms are rarely the same. The commonest terms whose bound stays below the
  tenth best score so far cannot bring in a document on their own: only documents
  of the other terms are looked up in their lists.

Nothing that could reach the first ten is skipped. Blocks are searched apart,
and Spark keeps the best rows of each question.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from albaran.llm.char_ngrams import groups
from albaran.llm.text import documents
from albaran.llm.words import words
from albaran.session import scratch_path

BEST = 10
#: Share of the length in the saturation of term counts, in percent.
LENGTH_SHARE = 90
#: Questions travel to all tasks in sets with about so many terms (a few MB).
SET_TERMS = 200_000
#: Blocks are cut at about so many characters, between documents.
BLOCK_CHARS = 4_000_000


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms, and the documents holding each term asked for."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        top = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(top / (2 * int(n) + 1))) for n in self.holding], np.int64)

    def damping(self, lengths: list[int]) -> np.ndarray:
        """How much a document's length damps its term counts; 100 at the mean length."""
        each = LENGTH_SHARE * self.documents
        return np.array([100 - LENGTH_SHARE + each * n // max(1, self.terms) for n in lengths], np.int64)


@dataclass(frozen=True)
class Pair:
    """What two terms add to the documents that hold both.

    ``bound``: the most that the two can add to any document, with one or both;
    ``floor``: the k-th largest joint impact, which k documents reach or exceed.
    """

    bound: int
    floor: int


class Block:
    """Posting lists of one block of documents with their impacts, ordered by term
    and document, and the pair lists of its ``k`` best results."""

    def __init__(self, lengths: list[int], term: np.ndarray, owner: np.ndarray, impact: np.ndarray, k: int) -> None:
        cuts = np.flatnonzero(np.diff(term)) + 1
        heads = term[np.concatenate([[0], cuts])].tolist() if len(term) else []
        self.lists = dict(zip(heads, zip(np.split(owner, cuts), np.split(impact, cuts))))
        self.size, self.k = len(lengths), k
        self.pairs: dict[tuple[int, int], Pair] = {}

    def pair(self, a: int, b: int) -> Pair:
        if (a, b) not in self.pairs:
            (docs, left), (others, right) = self.lists[a], self.lists[b]
            level = np.zeros(self.size, np.int64)
            level[docs] = left
            both = level[others] > 0
            joint = level[others[both]] + right[both]
            bound = max(int(x.max()) for x in (joint, left, right) if len(x))
            self.pairs[a, b] = Pair(bound, _kth(joint, self.k))
        return self.pairs[a, b]

    def bounds(self, terms: list[int]) -> list[int]:
        """For every k, the most that the first k terms together can add to a document."""
        out = [0]
        for i, t in enumerate(terms):
            alone = out[i] + int(self.lists[t][1].max())
            out.append(min(alone, out[i - 1] + self.pair(terms[i - 1], t).bound) if i % 2 else alone)
        return out

    def best(self, terms: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents among which are the k best for the terms (commonest first), with
        ties for the last place, and their scores."""
        k, terms = self.k, [t for t in terms if t in self.lists]
        bounds = self.bounds(terms)
        least = max([1, *(self.pair(a, b).floor for a, b in zip(terms[::2], terms[1::2]))])
        score, seen, left = np.zeros(self.size, np.int64), np.zeros(self.size, bool), len(terms)
        # Rarest terms first, until those left cannot lift a new document to the k-th place.
        while left and bounds[left] >= least:
            left -= 1
            docs, impact = self.lists[terms[left]]
            score[docs] += impact
            seen[docs] = True
            least = max(least, _kth(score[docs], k))
        found = np.flatnonzero(seen)
        while True:
            found = found[score[found] + bounds[left] >= least]
            if not left:
                return found, score[found]
            left -= 1
            docs, impact = self.lists[terms[left]]
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            score[found] += np.where(docs[at] == found, impact[at], 0)
            least = max(least, _kth(score[found], k))


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th largest score, 0 if there are fewer."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def question_sets(items: DataFrame, terms: int = SET_TERMS) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Questions with their distinct terms, in sets of bounded size, read one after the other."""
    part, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        own = {w for run in words(row["text"]) for w in run}
        part.append((row["item_id"], own))
        size += len(own)
        if size >= terms:
            yield part
            part, size = [], 0
    if part:
        yield part


def index(docs: DataFrame, number: dict[bytes, int], chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per block of documents: their ids and lengths, and the posting lists
    of the numbered terms, ordered by term and document (``owner``: place in the block)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for first, texts in groups(batch.column("text").to_pylist(), chars):
                lengths, found = [], []
                for text in texts:
                    n, own = 0, Counter()
                    for piece in words(text):
                        n += len(piece)
                        own.update(map(number.get, piece))
                    del own[None]
                    lengths.append(n)
                    found.append(own)
                owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(x) for x in found])
                term = np.fromiter((t for x in found for t in x), np.int32, len(owner))
                times = np.fromiter((n for x in found for n in x.values()), np.int32, len(owner))
                order = np.argsort(term, kind="stable")
                ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                lists = ids, lengths, term[order], owner[order], times[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.list_(t)) for x, t in zip(lists, (batch.schema.field("doc_id").type, pa.int64(), *[pa.int32()] * 3))],
                    ["doc_ids", "lengths", "term", "owner", "times"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_ids array<{kind}>, lengths array<long>, term array<int>, owner array<int>, times array<int>"
    )


def corpus_figures(blocks: DataFrame, terms: int) -> Corpus:
    """Added up over all blocks; one row per term asked for comes to the driver."""
    size = blocks.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()

    def run(batches):
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("term").flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    holding = np.zeros(terms, np.int64)
    for term, n in blocks.select("term").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    return Corpus(size[0], size[1] or 0, holding)


def search_set(docs: DataFrame, questions: list[tuple[object, set[bytes]]], k: int) -> DataFrame:
    """The best documents of every block for each question (``place``: its place in the set)."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    number = {t: i for i, t in enumerate(sorted({t for _, own in questions for t in own}))}
    out = scratch_path(spark, "postings")
    index(docs, number).write.parquet(out)
    blocks = spark.read.parquet(out)
    corpus = corpus_figures(blocks, len(number))
    weights = corpus.weights()
    asked = [sorted((number[t] for t in own), key=lambda t: (-corpus.holding[t], t)) for _, own in questions]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths, *postings = (batch.column(c)[i].values for c in batch.schema.names)
                lengths = lengths.to_pylist()
                term, owner, times = (x.to_numpy().astype(np.int64) for x in postings)
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * corpus.damping(lengths)[owner]))
                block = Block(lengths, term, owner, impact, k)
                found = [block.best(terms) for terms in asked]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.arange(len(asked)), [len(d) for d, _ in found])),
                        ids.take(pa.array(np.concatenate([d for d, _ in found]))),
                        pa.array(np.concatenate([s for _, s in found])),
                    ],
                    ["place", "doc_id", "score"],
                )

    return blocks.mapInArrow(run, f"place long, doc_id {kind}, score long").where("score > 0")


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Equal scores rank by doc_id, null first. Only scores above 0 count,
    so a question without terms, null or empty, gives no rows; so do empty
    tables. Repeated documents are ranked each for itself, and an item_id that
    stands in several rows gets one ranking for each. Texts of any length are
    read whole, in pieces.
    """
    kinds = items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    spark = docs.sparkSession
    found = spark.createDataFrame([], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    for questions in question_sets(items):
        names = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(questions)], f"place long, item_id {kinds[0]}")
        # Each task passes on its own best rows only, before they meet.
        best = search_set(docs, questions, k).select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)
        found = found.union(best.join(F.broadcast(names), "place").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
