"""Where the tokens of two tokenizers meet, for moving labels or models between them.

Tokenizer A is a byte-level vocabulary of ranks, B a SentencePiece model.  Both
read the same bytes, so tokens are compared by the bytes they cover.  An A and
a B token that overlap are linked; where both end at the same byte, the text is
cut, and the tokens between two cuts form a group.

All texts of a block are merged in lockstep: one state vector holds every
text's place in A and in B, and each step links the two tokens there and moves
on whichever ends first.  Finished texts leave the vector.  Long texts are
entered as several stretches, so that they do not run on alone.

Token ids are stored once and read again, because tokenizing costs more than
merging.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.words import read_table
from gustline.workspace import fresh_path, stable

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

# How byte-level tokenizers cut a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A tokens of one stretch, and bytes of packed tokens merged together.  Merging
# takes about fifty times that much memory.
STRETCH = 256
BLOCK_BYTES = 1_000_000

# A pair is frequent if it makes up this share of all links.  There can be at
# most 2**20 such pairs.
FREQUENT = 2.0**-20

TOKENS = "doc_id bigint, row bigint, a binary, b binary"


class Vocabularies:
    """Both tokenizers, and the bytes that each of their tokens covers."""

    def __init__(self, ranks: bytes, model: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.a_bytes[rank] = token
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))
        self.a_type, self.b_type = (np.min_scalar_type(len(own) - 1).newbyteorder("<") for own in (self.a_bytes, self.b_bytes))

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed A and B tokens of a text; none if one of them does not spell it."""
        if not text:
            return b"", b""
        whole = " " + text
        a, b = self._a.encode_ordinary(whole), self._b.encode(text)
        spelt = whole.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != spelt or b"".join(map(self.b_bytes.__getitem__, b)) != spelt:
            return b"", b""
        return np.array(a, self.a_type).tobytes(), np.array(b, self.b_type).tobytes()


@lru_cache(maxsize=1)
def _vocabularies(ranks: bytes, model: bytes) -> Vocabularies:
    return Vocabularies(ranks, model)


class Block(NamedTuple):
    """Tokens of several texts on end: ids, the byte at which each ends, and the first of each text."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray


def joined(vocabularies: Vocabularies, a: list[bytes], b: list[bytes]) -> Block:
    """The block of texts with these packed tokens."""
    ids_a = np.frombuffer(b"".join(a), vocabularies.a_type).astype(np.int64)
    ids_b = np.frombuffer(b"".join(b), vocabularies.b_type).astype(np.int64)
    firsts = [np.cumsum([0, *map(len, packed)]) // kind.itemsize
              for packed, kind in ((a, vocabularies.a_type), (b, vocabularies.b_type))]
    return Block(ids_a, ids_b, np.cumsum(vocabularies.a_sizes[ids_a]), np.cumsum(vocabularies.b_sizes[ids_b]), *firsts)


def merge(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of a block, as places in its A and B tokens.

    Returns the A and B places of all links, in no order, and those of the
    last tokens of all groups, in order.
    """
    a_ends, b_ends = block.a_ends, block.b_ends
    texts = np.diff(block.a_first)
    stretches = -(-texts // STRETCH)
    inside = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    at_a = np.repeat(block.a_first[:-1], stretches) + inside * STRETCH
    stop = np.minimum(at_a + STRETCH, np.repeat(block.a_first[1:], stretches))
    # The B token that covers the first byte of the stretch.
    at_b = np.searchsorted(b_ends, np.append(0, a_ends)[at_a], side="right")
    links, cuts = [], []
    while len(at_a):
        links.append((at_a, at_b))
        end_a, end_b = a_ends[at_a], b_ends[at_b]
        both = end_a == end_b
        cuts.append((at_a[both], at_b[both]))
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    none = np.zeros(0, np.int64)
    link_a, link_b = (np.concatenate([none, *part]) for part in zip(*links)) if links else (none, none)
    cut_a, cut_b = (np.sort(np.concatenate([none, *part])) for part in zip(*cuts)) if cuts else (none, none)
    return link_a, link_b, cut_a, cut_b


def _written(vocabularies: Vocabularies, block: Block, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;`` on end, and where each text begins."""
    size_a, size_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    a_group, b_group = np.repeat(np.arange(len(cut_a)), size_a), np.repeat(np.arange(len(cut_b)), size_b)
    place_a = np.arange(len(block.a)) + (np.cumsum(size_b) - size_b)[a_group]
    place_b = np.arange(len(block.b)) + np.cumsum(size_a)[b_group]
    most = max(len(vocabularies.a_bytes), len(vocabularies.b_bytes))
    codes = np.zeros(len(block.a) + len(block.b), np.int64)
    codes[place_a], codes[place_b] = block.a, block.b
    codes[place_a[cut_a]] += most
    codes[place_b[cut_b]] += 2 * most
    words = _numbers(most)[codes]
    begins = np.append(0, np.cumsum(np.char.str_len(words)))[block.a_first + block.b_first]
    return words.tobytes().translate(None, b"\0"), begins


@lru_cache(maxsize=1)
def _numbers(most: int) -> np.ndarray:
    """The ids below ``most`` as text, followed by a comma, then by a bar, then by a semicolon."""
    return np.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(most)])


class Tokenized(NamedTuple):
    """Stored tokens of all texts, and what reads them on an executor."""

    tokens: DataFrame
    files: object

    def vocabularies(self) -> Vocabularies:
        return _vocabularies(*self.files.value)


def tokenize(docs: DataFrame, folder: str | None = None) -> Tokenized:
    """Encode the ``text`` of every row with both tokenizers and store the tokens.

    ``folder`` holds the tokenizer files and defaults to ``TOKENIZER_DIR``.
    ``row`` tells rows with one ``doc_id`` apart.
    """
    contents = []
    for name in (RANK_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as source:
            contents.append(source.read())
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast(tuple(contents))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = _vocabularies(*files.value)
        for batch in batches:
            tokens = [both.encode(text) for text in batch["text"]]
            yield batch[["doc_id", "row"]].assign(a=[a for a, _ in tokens], b=[b for _, b in tokens])

    path = fresh_path(spark, "aligned-tokens")
    texts = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string"))
    texts.mapInPandas(encode, TOKENS).write.option("compression", "zstd").parquet(path)
    return Tokenized(spark.read.parquet(path), files)


def _blocks(tokenized: Tokenized, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Block]]:
    """Batches cut into blocks of about ``BLOCK_BYTES`` packed tokens; a longer text is a block of its own."""
    both = tokenized.vocabularies()
    for batch in batches:
        part = (batch["a"].map(len) + batch["b"].map(len)).cumsum() // BLOCK_BYTES
        for _, rows in batch.groupby(part):
            yield rows, joined(both, list(rows["a"]), list(rows["b"]))


def _pairs(block: Block, link_a: np.ndarray, link_b: np.ndarray) -> np.ndarray:
    return block.a[link_a] << 32 | block.b[link_b]


def count_pairs(tokenized: Tokenized) -> DataFrame:
    """How many links join each A id with each B id: ``pair``, ``n``, and whether no other A id has more, ``best``.

    ``pair`` holds the A id in its upper and the B id in its lower half.
    """
    own = Tokenized(None, tokenized.files)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, block in _blocks(own, batches):
            pairs, n = np.unique(_pairs(block, *merge(block)[:2]), return_counts=True)
            yield pd.DataFrame({"pair": pairs, "n": n})

    counts = tokenized.tokens.mapInPandas(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stable(counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return stable(counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def align(tokenized: Tokenized, counts: DataFrame) -> DataFrame:
    """Tokens, groups and links of every text, with how common its links are.

    Frequent pairs are looked up in memory.  Each text gives one item with the
    sums over these, and one item per other pair, which a join completes.
    """
    links = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("n") >= max(1.0, links * FREQUENT)).orderBy("pair").toPandas()
    spark = counts.sparkSession
    told = spark.sparkContext.broadcast((frequent["pair"].to_numpy("int64"), frequent["n"].to_numpy("int64"), frequent["best"].to_numpy("int64")))
    own = Tokenized(None, tokenized.files)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, n, best = told.value
        for rows, block in _blocks(own, batches):
            link_a, link_b, cut_a, cut_b = merge(block)
            text = np.searchsorted(block.a_first, link_a, side="right") - 1
            found = _pairs(block, link_a, link_b)
            at = np.searchsorted(pairs, found)
            known = np.append(pairs, -1)[at] == found
            rare = np.lexsort((found[~known], text[~known]))
            first_rare = np.searchsorted(text[~known][rare], np.arange(1, len(rows)))
            written, begins = _written(own.vocabularies(), block, cut_a, cut_b)

            def total(values: np.ndarray) -> np.ndarray:
                return np.bincount(text[known], values[at[known]], len(rows)).astype("int64")

            yield pd.DataFrame({
                "doc_id": rows["doc_id"].array, "row": rows["row"].array,
                "n_a": np.diff(block.a_first), "n_b": np.diff(block.b_first),
                "n_groups": np.diff(np.searchsorted(cut_a, block.a_first)),
                "n_links": np.bincount(text, minlength=len(rows)),
                "n_best": total(best), "count_sum": total(n),
                "groups_sha256": [hashlib.sha256(written[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(begins, begins[1:])],
                "rare": np.split(found[~known][rare], first_rare),
            })

    sums = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    found = stable(tokenized.tokens.mapInPandas(read, f"doc_id bigint, row bigint, {sums}, rare array<bigint>"))
    others = found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    added = others.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best"), F.sum(F.col("times") * F.col("n")).alias("sum"))

    def whole(column: str, more: str) -> Column:
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    return found.join(added, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", whole("n_best", "best"), whole("count_sum", "sum"), "groups_sha256")


def token_alignment(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in the ``text`` of every row.

    ``n_links`` pairs of tokens overlap and ``n_groups`` groups of tokens cover
    the same bytes; ``groups_sha256`` is the SHA-256 of their ids, written as
    ``a1,a2|b1;a3|b2``.  A pair's count is how many links of all texts join its
    two ids: ``count_sum`` adds it up over the links, and ``n_best`` of them
    have the highest count of their B id.  Null and empty texts, and texts that
    B cannot spell back, have no tokens, zeros and an empty ``groups_sha256``.
    Every row counts and comes back, repeated ones too.
    """
    tokenized = tokenize(docs, folder)
    return align(tokenized, count_pairs(tokenized))


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the two tokenizers' tokens line up in every document."""
    return token_alignment(read_table(spark, tables, "documents"))
