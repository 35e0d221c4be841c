"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

A text is cut into words by the byte-level split pattern, and each word is
merged on its own.  Short words keep two small lists side by side: the parts
between the remaining boundaries and the merge ranks of adjacent parts.  Each
step looks for the smallest rank, deletes that boundary and refreshes the two
ranks beside it.  That scan is quadratic, so long words use a heap instead and
give the same tokens.

Token ids travel as packed little-endian unsigned 32-bit integers, the layout
that training shards store.
"""

from __future__ import annotations

import heapq
import json
import os
import sys
from array import array
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.words import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# How byte-level tokenizers cut a text into words.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Words of more bytes than this are merged with a heap.
SHORT_WORD = 96

# Words whose tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

_NO_MERGE = 1 << 62


def _byte_symbols() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes texts to token ids and back, by a tokenizer file's vocabulary."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        symbols = _byte_symbols()
        ids = parsed["model"]["vocab"]
        self.token_bytes = {i: bytes(symbols[c] for c in token) for token, i in ids.items()}
        self.byte_ids = [0] * 256
        for token, i in ids.items():
            if len(token) == 1:
                self.byte_ids[symbols[token]] = i
        # (left id, right id) in one integer -> merge rank; rank -> merged id.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        marks = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self._marks = regex.compile("(" + "|".join(marks) + ")") if marks else None
        self._words = regex.compile(SPLIT).findall
        self._known: dict[str, list[int]] = {}

    def encode(self, text: str) -> array:
        """Token ids of a text; special tokens written in it become their ids."""
        out = array("I")
        known = self._known
        for chunk in self._marks.split(text) if self._marks else (text,):
            if chunk in self.special:
                out.append(self.special[chunk])
                continue
            for word in self._words(chunk):
                tokens = known.get(word)
                if tokens is None:
                    tokens = self._remember(word)
                out.extend(tokens)
        return out

    def decode(self, tokens: array) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")

    def _remember(self, word: str) -> list[int]:
        data = word.encode()
        if len(data) > SHORT_WORD:
            return self.merge_long(data)
        if len(self._known) >= REMEMBERED_WORDS:
            self._known.clear()
        tokens = self._known[word] = self.merge_short(data)
        return tokens

    def merge_short(self, word: bytes) -> list[int]:
        """Merge a word by scanning the ranks of its boundaries."""
        ranks, merged = self.ranks, self.merged
        parts = [self.byte_ids[b] for b in word]
        beside = [ranks.get(a << 32 | b, _NO_MERGE) for a, b in zip(parts, parts[1:])]
        while beside:
            best = min(beside)
            if best == _NO_MERGE:
                break
            at = beside.index(best)
            parts[at] = merged[best]
            del parts[at + 1], beside[at]
            if at:
                beside[at - 1] = ranks.get(parts[at - 1] << 32 | parts[at], _NO_MERGE)
            if at < len(beside):
                beside[at] = ranks.get(parts[at] << 32 | parts[at + 1], _NO_MERGE)
        return parts

    def merge_long(self, word: bytes) -> list[int]:
        """Merge a word of any length with a heap of its boundaries."""
        ranks, merged = self.ranks, self.merged
        parts: list[int | None] = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                rank = ranks.get(parts[left] << 32 | parts[right])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, parts[left], parts[right]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            rank, left, a, b = heapq.heappop(heap)
            right = after[left]
            if right >= len(parts) or parts[left] != a or parts[right] != b:
                continue  # one of the two parts has been merged since
            parts[left], parts[right] = merged[rank], None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]


@lru_cache(maxsize=2)
def _codec(spec: str) -> BytePairCodec:
    return BytePairCodec(spec)


def _packed(tokens: array) -> bytes:
    if sys.byteorder == "big":
        tokens.byteswap()
    return tokens.tobytes()


def _unpacked(data: bytes) -> array:
    tokens = array("I", data)
    if sys.byteorder == "big":
        tokens.byteswap()
    return tokens


class Tokenizer:
    """Spark expressions that encode and decode with one tokenizer file.

    ``folder`` holds the file and defaults to ``TOKENIZER_DIR``.  The driver
    reads the file once and broadcasts its text, about 1.5 MB.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, file: str = VOCABULARY_FILE):
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
        with open(path, encoding="utf-8") as source:
            spec = spark.sparkContext.broadcast(source.read())

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            codec = _codec(spec.value)
            return texts.map(lambda text: _packed(codec.encode(text or "")))

        @F.pandas_udf("string")
        def decode(tokens: pd.Series) -> pd.Series:
            codec = _codec(spec.value)
            return tokens.map(lambda data: codec.decode(_unpacked(data or b"")))

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Packed token ids of a text column; none for a null or empty text."""
        return self._encode(text)

    def decode(self, tokens: Column | str) -> Column:
        """The text of a column of packed token ids."""
        return self._decode(tokens)


def token_count(tokens: Column | str) -> Column:
    """How many ids a column of packed token ids holds."""
    return F.floor(F.octet_length(tokens) / 4)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    One row per document: its token count, the SHA-256 of its packed token
    ids and the SHA-256 of the decoded text.  Null texts count as empty.
    """
    tokenizer = Tokenizer(spark)
    encoded = read_table(spark, tables, "documents").select(
        "doc_id", tokenizer.encode("text").alias("token_ids")
    )
    return encoded.select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("token_ids").cast("binary"), 256).alias("decoded_sha256"),
    )
