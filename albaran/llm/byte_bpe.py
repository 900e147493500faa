"""Byte-level BPE encoding and decoding with the tokenizers library.

The vocabulary is a rank file (one ``base64-token rank`` per line).  Byte-level
models store each byte as a printable character; encoding maps bytes to those
characters, decoding reverses the map, so a character that was split between
tokens comes back whole once its bytes are joined.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from albaran.llm.text import documents

#: Texts are encoded in groups of about so many characters, which bounds the
#: library's per-token records.
GROUP_CHARS = 500_000
#: A single blank between two visible characters always starts a new token, so
#: what lies between such blanks can be encoded on its own and remembered.
CHUNK = re.compile(r"(?<=\S) (?=\S)")
#: Texts without these can be cut at every blank.
ODD_BLANK = re.compile(r" \s|\s |^ | $")
#: Chunks that a worker remembers (about 200 bytes each) before it starts afresh.
REMEMBERED = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    visible Latin-1, else the next free code point from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    out, free = [], 256
    for byte in range(256):
        out.append(chr(byte if byte in visible else free))
        free += byte not in visible
    return out


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_rules(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every pair of tokens that joins to a token, in the order of its rank."""
    rules = []
    for token, _ in sorted(ranks.items(), key=lambda x: x[1]):
        rules += [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    return rules


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        from tokenizers import Tokenizer, models, pre_tokenizers

        characters = byte_characters()
        show = lambda token: "".join(characters[b] for b in token)
        model = models.BPE(
            vocab={show(t): r for t, r in ranks.items()},
            merges=[(show(a), show(b)) for a, b in merge_rules(ranks)],
            ignore_merges=True,
        )
        self.tokenizer = Tokenizer(model)
        # splits as GPT-2 does: contractions, words, numbers, symbols, spaces
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        byte_of = {c: b for b, c in enumerate(characters)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.pieces = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, number in vocabulary.items():
            self.pieces[number] = bytes(byte_of[c] for c in token)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[tuple[int, int]]]]:
        """Ids of each text and the character span that each id came from."""
        for found in self.tokenizer.encode_batch(texts, add_special_tokens=False):
            yield found.ids, found.offsets

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, encoding every distinct chunk once."""
        heads, tails = [], []
        for text in texts:
            head, *tail = CHUNK.split(text) if ODD_BLANK.search(text) else text.split(" ")
            heads.append(head)
            tails.append(tail)
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*tails).difference(self.known))
        found = self.tokenizer.encode_batch_fast([*heads, *(" " + x for x in new)], add_special_tokens=False)
        coded = [array("I", x.ids).tobytes() for x in found]
        self.known.update(zip(new, coded[len(heads) :]))
        for head, tail in zip(coded, tails):
            yield np.frombuffer(head + b"".join(map(self.known.__getitem__, tail)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))

    def forget(self) -> None:
        """Free what a task remembered: its worker stays on beside later stages."""
        self.known = {}
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """One codec per Python worker and vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(read_ranks(vocabulary.splitlines()))


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs with about ``GROUP_CHARS`` bytes of text, so
    that a worker holds the texts and ids of few rows at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    part = ends // GROUP_CHARS
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def rank_file(path: str | None = None) -> bytes:
    """A vocabulary, about a megabyte, to travel with the tasks. Without a path:
    the multilingual one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_checked(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """The given columns, ``ids`` (array<int>) and ``n_tokens``. Null text has no
    ids. Every text must come back from its ids byte for byte, else the job fails.
    Columns of these names in the input are replaced."""
    docs = docs.drop("ids", "n_tokens")

    def run(batches):
        own = codec(vocabulary)
        for batch in (part for whole in batches for part in _slices(whole)):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            ids = list(own.ids(texts))
            for text, found in zip(texts, ids):
                if own.decode(found) != text.encode():
                    raise ValueError("a text did not survive encoding: " + text[:80])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64())],
                [*batch.schema.names, "ids", "n_tokens"],
            )
        own.forget()

    more = F.array().cast("array<int>").alias("ids"), F.lit(0).cast("long").alias("n_tokens")
    return docs.mapInArrow(run, docs.select("*", *more).schema)


def encode_with_spans(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """The given columns with ``ids``, ``starts`` and ``ends``: each id's characters
    in the text. Ids that hold parts of one character share its span."""

    def run(batches):
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            found = [x for group in _groups(texts) for x in codec(vocabulary).encode(group)]
            more = [[i for i, _ in found], [[a for a, _ in o] for _, o in found], [[b for _, b in o] for _, o in found]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x, pa.list_(pa.int32())) for x in more)],
                [*batch.schema.names, "ids", "starts", "ends"],
            )

    empty = F.array().cast("array<int>")
    return docs.mapInArrow(run, docs.select("*", *(empty.alias(c) for c in ("ids", "starts", "ends"))).schema)


def round_trip(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens and digests of the ids
    (little-endian, 32 bits each) and of the decoded bytes."""

    def run(batches):
        own = codec(vocabulary)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for group in _groups([x or "" for x in batch.column("text").to_pylist()]):
                for ids in own.ids(group):
                    counts.append(len(ids))
                    ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    text_sha.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        own.forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of every document through the multilingual vocabulary."""
    return round_trip(documents(spark, folder), rank_file())
