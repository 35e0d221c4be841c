"""Alignment of two tokenizers against a loop over all token pairs."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import pandas as pd
import sentencepiece
from tokenizers import Tokenizer

from gustline.llm import alignment


def expected(texts):
    """The stated columns for every text, from byte ranges compared one by one."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def ranges(ids, spell):
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + len(spell(i))))
            at = found[-1][2]
        return found, b"".join(map(spell, ids))

    def spell_a(i):
        return bytes(symbols[c] for c in a_model.id_to_token(i))

    def spell_b(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        a, b, links = [], [], []
        if text:
            a, a_text = ranges(a_model.encode(" " + text, add_special_tokens=False).ids, spell_a)
            b, b_text = ranges(b_model.encode(text), spell_b)
            if not a_text == b_text == (" " + text).encode():
                a = b = []
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        counts.update(links)
        rows.append((a, b, links))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    out = []
    for number, (a, b, links) in enumerate(rows):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            ",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(j) for j, _, e in b if low < e <= high)
            for low, high in zip([0, *cuts], cuts)
        ]
        out.append((number, len(a), len(b), len(cuts), len(links), sum(counts[x] == best[x[1]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return out


def found(spark, texts):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, row int")
    return sorted(map(tuple, alignment.token_alignment(docs).collect()))


def test_equals_a_loop_over_all_pairs(spark, monkeypatch):
    draw = random.Random(3)
    words = "the running of 12,345 unbelievably naïve 日本語の文 straße don't \t\n é 🙂 <|endoftext|> </s> antidisestablishment".split(" ")
    texts = [None, "", " ", "a", "▁", "<unk>", "  two  spaces ", "x" * 700, "=" * 300, " " * 300, "\0", "a b", "one ▁ two"]
    texts += [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(60)]
    texts += texts[-5:]
    want = expected(texts)
    assert found(spark, texts) == want
    assert 3 <= sum(row[1] == 0 for row in want) < 10
    monkeypatch.setattr(alignment, "FREQUENT", 0.01)  # most pairs now go through the join
    assert found(spark, texts) == want


def test_long_texts_are_cut_into_stretches_without_a_seam(spark):
    text = "Unverhofft kommt oft, " * 400
    assert found(spark, [text]) == expected([text])


def test_empty_table(spark):
    assert found(spark, []) == []


def test_many_texts_are_merged_in_bounded_memory():
    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, name), "rb").read() for name in (alignment.RANK_FILE, alignment.PIECE_FILE)]
    own = alignment.Tokenized(None, SimpleNamespace(value=tuple(files)))
    a, b = own.vocabularies().encode("Unverhofft kommt oft, " * 400)
    batch = pd.DataFrame({"a": [a] * 1000, "b": [b] * 1000})
    tracemalloc.start()
    links = sum(len(alignment.merge(block)[0]) for _, block in alignment._blocks(own, iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links >= 1000 * len(a) // 2
    assert peak < 100_000_000
