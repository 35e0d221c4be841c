"""Corpus operators against brute-force versions, round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gustline.llm import (bpe, chat, components, decontaminate, language, lattice, licenses, likelihood,
                          near_duplicates, quality, toxicity, warc)
from gustline.llm.words import fold_of, plain_words, shingle_hashes

random.seed(5)
SYLLABLES = "ba de ki lo mu na po ri sa tu ve zo".split()
ODD = [None, "", " \n ", "!!!", "Été 日本 <|endoftext|> it's", "word " * 3000, "x" * 5000]


def prose(n):
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(n))


def documents(spark, texts):
    """Texts with ids from 0, beside columns whose names the operators use themselves."""
    rows = [(i, text, "x", 1.5, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string, score double, quality string")


def test_encoding_equals_the_tokenizers_library(spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    texts = [*ODD, prose(50), "a  b\t\nc d 12³ don't"]
    tokenizer = bpe.Tokenizer(spark)
    ids = documents(spark, texts).select("doc_id", tokenizer.encode("text").alias("ids"))
    for row in ids.select("doc_id", "ids", tokenizer.decode("ids").alias("text")).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"abababababab", *[bytes([i]) for i in range(256) if i not in b"ab"]]
    scores = lattice.rank_scores(len(pieces))
    weight = dict(zip(pieces, np.exp(scores)))

    def total(word):
        return sum(weight[word[:k]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in weight) if word else 1.0

    words = [b"", b"a", b"abab", b"babaabz", b"b" + b"ab" * 7]
    found = lattice.Lattice(pieces).log_prob(words, scores[:, None])[:, 0]
    assert np.allclose(found, np.log([total(w) for w in words]))


def test_vocabulary_keeps_its_long_pieces():
    pieces = lattice.read_pieces()
    assert {b"something", b"government", "действительно".encode()} <= set(pieces)
    scores = lattice.rank_scores(len(pieces))
    found = lattice.Lattice(pieces).log_prob([b"government"], scores[:, None])[0, 0]
    assert found >= scores[pieces.index(b"government")]


def test_every_round_of_fitting_reads_every_word(spark):
    pieces = [b"12", b"345", b"99", *[bytes([i]) for i in range(256)]]
    words, whole = [b"%d" % i for i in range(110_000)], lattice.Lattice(pieces)
    scores, occurs = lattice.rank_scores(len(pieces)), np.arange(len(words)) % 5 + 1.0
    for _ in range(3):
        uses = whole.expected_counts(words, occurs[:, None], scores[:len(pieces), None])[:, 0]
        counts = np.append(uses, occurs.sum()) + likelihood.SMOOTHING
        scores = np.log(counts / counts.sum())
    table = spark.range(len(words)).select(
        F.col("id").cast("string").cast("binary").alias("word"), (F.col("id") % 5 + 1).alias("n"))
    assert np.allclose(likelihood.fit_pieces(table, pieces, rounds=3), scores, rtol=0, atol=1e-9)


def test_words_of_many_lengths_share_a_block(monkeypatch):
    """Filling shorter words up changes neither probabilities nor uses."""
    draw, pieces = random.Random(2), [b"ab", b"aba", b"ba", "日本".encode(), *[bytes([i]) for i in range(256)]]
    words = ["".join(draw.choices("ab日本\0", k=draw.randrange(60))).encode() for _ in range(300)]
    scores, weights = lattice.rank_scores(len(pieces))[:, None], np.arange(1.0, 301)[:, None]
    together = lattice.Lattice(pieces)
    one_by_one = [together.log_prob([word], scores)[0, 0] for word in words]
    assert np.allclose(together.log_prob(words, scores)[:, 0], one_by_one, rtol=1e-12)
    uses = sum(together.expected_counts([word], weights[i : i + 1], scores) for i, word in enumerate(words))
    assert np.allclose(together.expected_counts(words, weights, scores), uses)
    monkeypatch.setattr(lattice, "BLOCK_BYTES", 500)
    assert np.allclose(together.log_prob(words, scores)[:, 0], one_by_one, rtol=1e-12)


def test_score_sums_all_segmentations(spark, tmp_path, monkeypatch):
    """The score of short texts equals a sum over every way to cut their words."""
    pieces = [b"ab", b"ba", b"aba", *[bytes([i]) for i in range(256)]]
    monkeypatch.setattr(likelihood, "read_pieces", lambda folder: pieces)
    texts = ["ab aba", "Ba b", "abab bab a", None, "ba ab", "c ab", "aba aba", "b", "a b", "ab", "bab", "abba"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    counts = Counter(w for i, t in enumerate(texts) if fold_of(i, 10) for w in [*(t or "").lower().encode().split(), b""])
    table = spark.createDataFrame(list(counts.items()), "word binary, n long")
    scores = likelihood.fit_pieces(table, pieces)
    weight = dict(zip(pieces, np.exp(scores)))

    def total(word):
        return sum(weight[word[:k]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in weight) if word else np.exp(scores[-1])

    for row in likelihood.text_likelihoods(spark, str(tmp_path)).collect():
        words = [*(texts[row.doc_id] or "").lower().encode().split(), b""]
        assert row.score == pytest.approx(sum(np.log10(total(word)) for word in words))


def test_likelihood_counts_and_base_scores(spark, tmp_path):
    texts = [*ODD, *[prose(40) for _ in range(60)]]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if fold_of(i, 10) for w in own)
    n, v = sum(counts.values()), len(counts)
    rows = likelihood.text_likelihoods(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        base = sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_near_duplicate_classes_equal_all_pairs(spark):
    base = [prose(80) for _ in range(12)]
    near = [" ".join(w if random.random() > 0.01 else "new" for w in random.choice(base).split()) for _ in range(60)]
    texts = [*ODD, *base, *near, base[0].upper(), None]
    sets = [set(near_duplicates.counted(shingle_hashes((t or "").encode(), 5)).tolist()) for t in texts]
    links = [(a, b) for b in range(len(texts)) for a in range(b)
             if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {row.doc_id: row.class_id for row in found} == dict(enumerate(group))


def test_templates_and_repeated_rows(spark):
    """Texts with too much of their own stay apart; a repeated row comes back once per row."""
    template = prose(90)
    texts = [f"{template} {prose(24)}" for _ in range(40)]
    rows = documents(spark, [*texts, texts[3]])
    found = near_duplicates.near_duplicate_classes(rows.unionAll(rows)).collect()
    expected = [*range(40), 3]
    assert sorted((r.doc_id, r.class_id) for r in found) == sorted([*enumerate(expected)] * 2)
    assert near_duplicates.near_duplicate_classes(rows.where("false")).collect() == []


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    gaps = []
    for _ in range(60):
        whole = np.repeat(rng.integers(0, 2**63, 80, dtype=np.uint64), rng.integers(1, 9, 80))
        part = whole[rng.random(len(whole)) < 0.7]
        one, two = (set(near_duplicates.counted(x).tolist()) for x in (whole, part))
        signed = near_duplicates.signatures([whole, part])
        gaps.append((signed[0] == signed[1]).mean() - len(one & two) / len(one | two))
    assert abs(np.mean(gaps)) < 0.03


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 70)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_licences_exact_and_misspelt(spark):
    texts = [*ODD, "Under the MIT License. Under the MIT-license", "under teh mit license", "notcc by nc but cc by nc cc by nc"]
    rows = {r.doc_id: r.notices for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    places = [[(n.label, n.first_word, n.phrase) for n in rows[i]] for i in range(len(texts))]
    assert not any(places[: len(ODD)])
    assert places[-3:] == [[("mit", 0, True), ("mit", 4, True)], [("mit", 0, False)], [("cc-by-nc", 4, True), ("cc-by-nc", 7, True)]]


def edits(one, two):
    """Letters to add, drop or change to turn one text into the other."""
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        row, before = [i], row
        for j, b in enumerate(two, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def test_licences_equal_a_search_of_every_place():
    """A notice is found exactly where some run of words is within its edits."""
    draw, finder = random.Random(6), licenses.NoticeFinder()
    for _ in range(120):
        notice = draw.choice(finder.notices)
        text = list(notice.words)
        for _ in range(draw.randrange(notice.edits + 3)):
            text[draw.randrange(len(text))] = draw.choice(["", "x", "e", "ee"])
        words = ["by", *"".join(text).split(), "to", "the"]
        own = finder.notices.index(notice)
        runs = [" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
        expected = any(edits(run, notice.words) <= notice.edits for run in runs if abs(len(run) - len(notice.words)) <= notice.edits)
        alone = licenses.NoticeFinder((finder.notices[own],)).find([w.encode() for w in words])
        assert bool(alone) == expected, (notice, words)


def test_licence_names_and_identifiers(spark):
    texts = {"SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl"}, "// SPDX-License-Identifier: 0BSD": {"bsd"},
             "the GNU Afero General Public License": {"agpl"}, "Creative Commons Attribution-NonCommercial 4.0": {"cc-by-nc"},
             "a Creative Commons Attribution 4.0 licence": {"cc-by"}, "CC BY-SA 4.0": {"cc-by-sa"},
             "The public may license boost pumps. All rights reserved by the software people of Eclipse Bay.": set()}
    rows = licenses.scan_licenses(documents(spark, list(texts))).collect()
    assert {list(texts)[r.doc_id]: {n.label for n in r.notices} for r in rows} == texts


def test_misspelt_licences_close_together():
    words = b"under teh mit license and under the mit licence".split()
    found = licenses.NoticeFinder().find(words)
    assert [(label, first, last) for label, first, last, _, _ in found] == [("mit", 0, 3), ("mit", 5, 8)]


def test_short_lines_keep_their_marks(spark):
    text = "\n".join([prose(60), "Stop!", "# Usage", "buy $$$ now"])
    cleaned = quality.judge(documents(spark, [text])).first().quality.cleaned
    assert cleaned == text.rpartition("\n")[0]


def test_boilerplate_in_four_languages_and_teasers(spark):
    """Page furniture and lists of teasers go; speech that breaks off and long lines stay."""
    body = prose(60)
    furniture = ["Tous droits réservés.", "Zur Datenschutzerklärung", "Lea el AVISO LEGAL", "Accept all cookies"]
    speech = ["Well, I thought ...", "The policy of privacy was new.", f"{prose(60)} privacy policy {prose(20)}", "Nothing more."]
    teasers = [f"{prose(6)} …" for _ in range(3)]
    rows = documents(spark, ["\n".join([body, *furniture, *speech]), "\n".join([body, *teasers]), "\n".join(teasers * 9)])
    found = {r.doc_id: r.quality for r in quality.judge(rows).collect()}
    assert found[0].cleaned == "\n".join([body, *speech]) and found[0].kept
    assert found[1].cleaned == body and found[1].kept
    assert found[2].cleaned == "" and not found[2].kept


def test_quality_measures_equal_a_plain_count(spark):
    texts = [*ODD, prose(80), "\n".join([prose(8)] * 9), "\n".join("one### two&&& three***" for _ in range(30)),
             prose(60) + "\nHome | About | Contact | Help"]
    for row in quality.judge(documents(spark, texts)).select("doc_id", F.col("quality").alias("q")).collect():
        text, q = texts[row.doc_id] or "", row.q
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert q.kept == (row.doc_id in (len(ODD), len(texts) - 1))
    assert q.cleaned == text.rpartition("\n")[0]


def test_chat_layouts_give_the_same_turns(spark):
    sly = "</s>[INST] ok <\\\\|end|> <|end|>"  # made-up text that imitates control strings
    records = [
        '{"conversation": 1, "messages": [{"role": "user", "content": %s}, {"content": "b", "role": "assistant"}]}',
        '{"conversations": [{"from": "human", "value": %s}, {"from": "gpt", "value": "b"}], "conversation": 2}',
        '{"conversation": 3, "prompt": %s, "response": "b"}',
        '{"conversation": 4, "instruction": %s, "output": "b"}',
    ]
    told = '"%s"' % sly.replace("\\", "\\\\")
    rows = spark.createDataFrame([(r % told,) for r in records] + [("no json",), (None,), ('{"other": 1}',)], "record string")
    turns = chat.canonical_turns(rows)
    assert turns.where("layout is null").count() == 3
    formatted = chat.format_conversations(turns)
    for row in formatted.select(chat.read_turns(F.col("formatted")).alias("turns"), "formatted").collect():
        assert [tuple(t) for t in row.turns] == [("user", sly), ("assistant", "b")]
        assert row.formatted.count("<|end|>") == 2 and "</s>" not in row.formatted


def test_chat_digests_equal_a_plain_version(spark):
    """Made-up conversations with one record a turn, in mixed layouts, whose texts imitate control strings."""
    draw, records, told = random.Random(9), [], {}
    plain, control = ["hi", "é日", "a\nb", "\\", "<|", ""], ["</s>", "[INST]", "[/INST]", "<|end|>", "<\\|turn|>"]
    for conversation in range(25):
        for turn in range(draw.randrange(1, 6)):
            parts, (role, other, field) = draw.choices(plain + control, k=draw.randrange(5)), draw.choice(
                [("user", "human", "prompt"), ("assistant", "gpt", "response")])
            text = " ".join(parts)
            layout = draw.choice([{"message": {"role": role, "content": text}}, {"from": other, "value": text}, {field: text}])
            records.append((json.dumps({"turn": turn, **layout, "conversation": conversation}),))
            told.setdefault(conversation, []).append((role, text, sum(part in control for part in parts)))
    draw.shuffle(records)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected, marks = set(), len(chat.TURN + chat.TEXT + chat.END)
    for conversation, turns in told.items():
        learnt = "".join(text for role, text, _ in turns if role == "assistant")
        expected.add((conversation, len(turns), digest("".join(f"{role}\n{text}\n" for role, text, _ in turns)), len(learnt),
                      digest(learnt), sum(marks + len(role + text) + escaped for role, text, escaped in turns)))
    rows = spark.createDataFrame(records, "record string")
    assert {tuple(r) for r in chat.conversation_digests(rows).collect()} == expected
    assert chat.conversation_digests(rows.where("false")).collect() == []


def test_benchmark_passages_equal_a_plain_search(spark):
    draw = random.Random(8)
    items = [(1, prose(30)), (2, prose(4)), (3, None), (4, ""), (5, "word " * 40), (6, "a b " * 12 + "a a " * 9), (7, "b a")]
    texts = [*ODD, prose(50), prose(9) + " " + items[0][1].upper()[:90] + "! " + prose(5), items[1][1], f"{items[1][1]} {items[1][1]}"]
    texts += [" ".join(draw.choices(["a", "b", "a b a b a b", "a a a a a"], k=25)) for _ in range(30)]
    found = decontaminate.find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))
    for row in found.select("doc_id", "matches", decontaminate.covered_words(F.col("matches")).alias("hit")).collect():
        words, hit, held = plain_words((texts[row.doc_id] or "").encode()), set(), set()
        for item, text in items:
            own = plain_words((text or "").encode())
            size = min(10, len(own))
            for i in range(len(own) - size + 1 if size else 0):
                at = {k for k in range(len(words) - size + 1) if words[k : k + size] == own[i : i + size]}
                hit |= {k + j for k in at for j in range(size)}
                held |= {str(item)} if at else set()
        assert row.hit == len(hit) and {m.item_id for m in row.matches} == held
        for m in row.matches:
            own = plain_words(dict(items)[int(m.item_id)].encode())
            start, at, end, after = m.first_word, m.item_word, m.first_word + m.n_words, m.item_word + m.n_words
            assert words[start:end] == own[at:after]
            assert not (start and at and words[start - 1] == own[at - 1]) or len(own) < 10
            assert words[end : end + 1] != own[after : after + 1] or after == len(own)


def test_repetitive_texts_are_searched_in_little_memory():
    item, text = b"again " * 20_000, [b"again"] * 100_000
    tracemalloc.start()
    found = decontaminate._matches(decontaminate.Benchmark([("1", item)]), [text])
    assert tracemalloc.get_traced_memory()[1] < 300_000_000
    tracemalloc.stop()
    assert sum(m["n_words"] for m in found[0]) >= len(text) and len(found[0]) < 10


def test_languages_and_toxicity_of_held_out_texts(spark):
    german = [" ".join(random.choices(["schön", "und", "nicht", "keit", "über"], k=30)) for _ in range(60)]
    texts = [*ODD, *german, *[prose(30) + (" vile scum" if i % 4 == 0 else "") for i in range(240)]]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("text").contains("ü") | F.col("text").contains("ö"), "de").otherwise("xx"))
    model = language.train(docs.where("doc_id % 5 > 0"))
    named = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert [named[i] for i in range(4)] == ["und"] * 4
    told = {i: "de" if i < len(ODD) + 60 else "xx" for i in range(len(ODD), len(texts))}
    assert told == {i: named[i] for i in told}
    labels = docs.where("doc_id % 3 > 0").select("doc_id", F.coalesce(F.col("text").contains("scum"), F.lit(False)).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    wrong = {i: scores[i] for i, t in enumerate(texts) if (scores[i] >= 0.5) != ("scum" in (t or ""))}
    assert not wrong


def segmentations(word, pieces):
    """Every way to cut a word into pieces."""
    if not word:
        return [[]]
    return [[word[:k], *rest] for k in range(1, len(word) + 1) if word[:k] in pieces for rest in segmentations(word[k:], pieces)]


def test_languages_equal_a_sum_over_all_segmentations(spark, monkeypatch):
    """Piece probabilities, predictions and scores on short texts."""
    pieces = [b"ab", b"ba", b"aba", *[bytes([i]) for i in range(256)]]
    monkeypatch.setattr(language, "read_pieces", lambda folder: pieces)
    texts = {"aab abab": "x", "ab ab ba": "x", "bbb aba b": "y", "BAB, bba": "y", "abba": "y"}
    docs = documents(spark, list(texts)).withColumn("lang", F.element_at(F.array(*map(F.lit, texts.values())), F.col("doc_id").cast("int") + 1))
    order = dict(zip(pieces, np.exp(lattice.rank_scores(len(pieces)))))
    uses = {lang: Counter(dict.fromkeys(pieces, language.SMOOTHING)) for lang in "xy"}
    for text, lang in texts.items():
        for word in plain_words(text.encode()):
            ways = segmentations(word, order)
            weights = [np.prod([order[piece] for piece in way]) for way in ways]
            for way, weight in zip(ways, weights):
                for piece in way:
                    uses[lang][piece] += weight / sum(weights)
    probs = {lang: {piece: n / sum(own.values()) for piece, n in own.items()} for lang, own in uses.items()}
    model = language.train(docs)
    assert np.allclose(np.exp(model.scores), [[probs[lang][piece] for lang in "xy"] for piece in pieces], rtol=1e-9, atol=0)
    for row in language.identify(docs, model).collect():
        words = plain_words(list(texts)[row.doc_id].encode())
        mean = {lang: np.exp(np.mean([np.log(sum(np.prod([own[piece] for piece in way]) for way in segmentations(word, own)))
                                      for word in words])) for lang, own in probs.items()}
        best = max(mean, key=mean.get)
        assert (row.lang_pred, row.score) == (best, pytest.approx(mean[best] / sum(mean.values())))


def test_toxicity_fit_follows_the_risk():
    """The fit equals one that gets the risk's slopes by trying small changes, on both sides of a clean risk of zero."""
    draw, n, prior, sides = np.random.default_rng(1), 4, 0.6, set()
    toxic, other = draw.random((30, n)) < [0.9, 0.5, 0.3, 0.2], draw.random((50, n)) < [0.05, 0.2, 0.3, 0.4]

    def risk(x, side):
        p, u = (1 / (1 + np.exp(-(rows @ x[:n] + x[n]))) for rows in (toxic, other))
        clean = u.mean() - prior * p.mean()
        return clean, (prior * (1 - p.mean()) + clean if side else -clean) + toxicity.DECAY / 2 * (x[:n] ** 2).sum()

    x, mean, square = np.append(np.zeros(n), -1.0), 0, 0
    for step in range(1, 61):
        side = risk(x, True)[0] >= 0
        sides.add(bool(side))
        slope = np.array([risk(x + d, side)[1] - risk(x - d, side)[1] for d in np.eye(n + 1) * 1e-5]) / 2e-5
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        x = x - toxicity.LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights, bias = toxicity.fit([np.flatnonzero(t) for t in toxic], [np.flatnonzero(t) for t in other], n, prior, steps=60)
    assert sides == {True, False}
    assert np.allclose([*weights, bias], x, atol=1e-4)


def test_rare_languages_are_learnt_beside_common_ones(spark):
    docs = documents(spark, [prose(5) for _ in range(400)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 2, "rare").when(F.col("doc_id") < 390, "common"))
    assert language.train(docs, rows=20).languages == ["common", "rare"]


def test_archives_return_every_capture(spark, tmp_path):
    payloads = [b"<p>a</p>", b"", None, b"<p>a</p>", b"x\r\n\r\nWARC/1.1\r\n\r\ny" * 50]
    rows = [(i, f"http://site.example/{i}", "2024-01-01T00:00:00Z", p, {"k": "v"}) for i, p in enumerate(payloads)]
    captures = spark.createDataFrame(rows, "capture_id bigint, url string, date string, payload binary, metadata map<string,string>")
    warc.write_warc(captures, str(tmp_path / "warc"))
    found = {r.capture_id: r for r in warc.capture_report(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == len(payloads)
    for i, payload in enumerate(payloads):
        data = payload or b""
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert [found[i].refers_to for i in range(5)] == [None, None, 1, 0, None]
    assert warc.capture_report(spark, str(tmp_path / "warc")).where("false").count() == 0
    warc.write_warc(captures.where("false"), str(tmp_path / "none"))
    assert warc.capture_report(spark, str(tmp_path / "none")).collect() == []


def test_archives_of_other_writers(spark, tmp_path):
    """One gzip member per record, one for all, and plain files give the same records."""
    blocks = [b"", b"\r\n", b"\r\n\r\n", b"a\r\n\r\n\r\nb\r\n", b"\xff\x00WARC/1.0\r\n\r\n", b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nxyz", b"end\r\n\r\n"]
    records = [b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(b), b)
               for i, b in enumerate(blocks)]
    for name, data in {"members.warc.gz": b"".join(map(gzip.compress, records)), "whole.warc.gz": gzip.compress(b"".join(records)),
                       "plain.warc": b"".join(records)}.items():
        (tmp_path / name).write_bytes(data)
        found = warc.read_warc(spark, str(tmp_path / name)).collect()
        assert sorted((r.record_id, bytes(r.payload)) for r in found) == [(f"<{i}>", b) for i, b in enumerate(blocks)]
    assert warc.read_warc(spark, str(tmp_path)).count() == 3 * len(blocks)


@pytest.mark.parametrize("texts", [[], [*ODD, prose(80), prose(80)]])
def test_pipeline_stages_take_any_documents(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == (2 if texts else 0)
