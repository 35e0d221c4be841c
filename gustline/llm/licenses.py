"""Licence notices in texts, found even when they are slightly misspelt.

Each notice is cut into one piece more than the edits it may hold, so at
least one piece of any match is exact.  Those exact seeds are cheap to find;
only around them does the ``regex`` library look for the whole notice with a
bounded number of edits, and report where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.words import plain_words, read_table, utf8


class Notice(NamedTuple):
    label: str
    words: str
    edits: int  # letters that may be added, dropped or changed


# Notices whose exact occurrences are counted and located.
PHRASES = (
    Notice("mit", "under the mit license", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc", 0),
)

# Further notices, which only add labels.
OTHER_NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 6),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("apache-2", "licensed under the apache license", 3),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("mpl-2", "mozilla public license version 2", 3),
    Notice("epl", "eclipse public license", 2),
    Notice("artistic", "the artistic license", 2),
    Notice("bsl-1", "boost software license", 2),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 6),
    Notice("ofl", "sil open font license", 2),
    Notice("cc0", "creative commons zero", 1),
    Notice("cc0", "cc0 1 0 universal", 0),
    Notice("cc-by", "creative commons attribution 4 0", 1),
    Notice("cc-by", "creative commons attribution 3 0", 1),
    Notice("cc-by", "creative commons attribution license", 2),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-nd", "creative commons attribution noderivatives", 3),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
)

# Labels of common SPDX identifiers.
SPDX = {
    "MIT": "mit", "ISC": "isc", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "0BSD": "bsd",
    "GPL-2.0": "gpl", "GPL-3.0": "gpl", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "AGPL-3.0": "agpl",
    "MPL-2.0": "mpl-2", "EPL-2.0": "epl", "BSL-1.0": "bsl-1", "Artistic-2.0": "artistic", "Unlicense": "unlicense",
    "OFL-1.1": "ofl", "CC0-1.0": "cc0", "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-ND-4.0": "cc-by-nd",
    "CC-BY-NC-4.0": "cc-by-nc",
}
SPDX_NOTICES = tuple(
    Notice(label, b" ".join(plain_words(f"SPDX-License-Identifier: {name}".encode())).decode(), 0) for name, label in SPDX.items()
)

FOUND = "array<struct<label: string, first_word: bigint, last_word: bigint, edits: int, phrase: boolean>>"


class NoticeFinder:
    """Finds notices among a text's words, joined and enclosed by single spaces."""

    def __init__(self, notices: tuple[Notice, ...] = PHRASES + OTHER_NOTICES + SPDX_NOTICES):
        self.notices = notices
        self.phrases = [notice.words.encode() for notice in notices]
        # Seed -> the notices it may belong to.
        self.seeds: dict[bytes, list[int]] = {}
        self.searches = []
        for i, (phrase, notice) in enumerate(zip(self.phrases, notices)):
            cuts = [round(k * len(phrase) / (notice.edits + 1)) for k in range(notice.edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                self.seeds.setdefault(phrase[start:end], []).append(i)
            pattern = b"(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(phrase, literal_spaces=True), notice.edits)
            self.searches.append(regex.compile(pattern, regex.BESTMATCH))

    def _windows(self, text: bytes) -> dict[int, list[list[int]]]:
        """For each notice, the separate stretches around its exact seeds."""
        near: dict[int, list[list[int]]] = {}
        for seed, owners in self.seeds.items():
            at = text.find(seed)
            while at >= 0:
                for i in owners:
                    reach = len(self.phrases[i]) + self.notices[i].edits + 1
                    near.setdefault(i, []).append([max(0, at - reach), at + len(seed) + reach])
                at = text.find(seed, at + 1)
        for i, windows in near.items():
            windows.sort()
            apart = windows[:1]
            for start, end in windows[1:]:
                if start <= apart[-1][1]:
                    apart[-1][1] = max(apart[-1][1], end)
                else:
                    apart.append([start, end])
            near[i] = apart
        return near

    def _misspelt(self, i: int, text: bytes, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """Each find of notice ``i`` in a stretch: the best one, then those before and after it."""
        parts = [(start, end)]
        while parts:
            start, end = parts.pop()
            if end - start < len(self.phrases[i]) - self.notices[i].edits:
                continue
            hit = self.searches[i].search(text, start, end)
            if hit:
                yield hit.start(), hit.end(), sum(hit.fuzzy_counts), i
                parts += [(start, hit.start()), (hit.end(), end)]

    def _spans(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Start, end, edits and notice of each find: exact ones, then those between them."""
        for i, windows in self._windows(text).items():
            phrase, loose = self.phrases[i], self.notices[i].edits > 0
            for start, end in windows:
                while start < end:
                    exact = text.find(b" %s " % phrase, start, end)
                    if loose:
                        yield from self._misspelt(i, text, start, exact if exact >= 0 else end)
                    if exact < 0:
                        break
                    start = exact + 1 + len(phrase)
                    yield exact + 1, start, 0, i

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, int, bool]]:
        """Each notice in a text, in text order.

        Gives its label, first and last word, edits, and whether it is an
        exact occurrence of one of ``PHRASES``.
        """
        text = b" %s " % b" ".join(words)
        found, at, word = [], 0, -1
        for start, end, edits, i in sorted(self._spans(text)):
            word += text.count(b" ", at, start)
            at = start
            last = word + text[start:end].strip().count(b" ")
            found.append((self.notices[i].label, word, last, edits, edits == 0 and self.notices[i] in PHRASES))
        return found


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every text: ``key``, ``n_words`` and ``notices``.

    ``notices`` lists each find with its label, first and last word (from 0),
    edits and ``phrase``, true for an exact occurrence
    of one of ``PHRASES``.  Null and empty texts have no words and no notices.
    """
    finder = NoticeFinder()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data in batch["data"]:
                words = plain_words(data)
                rows.append((len(words), [
                    {"label": label, "first_word": first, "last_word": last, "edits": edits, "phrase": phrase}
                    for label, first, last, edits, phrase in finder.find(words)
                ]))
            yield pd.DataFrame({
                key: batch[key], "n_words": [n for n, _ in rows], "notices": [found for _, found in rows],
            })

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, utf8(text).alias("data")).mapInPandas(scan, f"`{key}` {kind}, n_words bigint, notices {FOUND}")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of every document, with the places of the exact phrases.

    ``n_base`` counts the exact phrases, ``first_word`` and ``last_word`` are
    the smallest and largest word at which one starts, ``base_labels`` are
    their labels, ``labels`` adds those of misspelt and further notices, and
    ``score`` falls from 1 by a tenth for each edit of the best find.
    """
    found = scan_licenses(read_table(spark, tables, "documents"))
    exact = F.filter("notices", lambda n: n["phrase"])
    starts = F.transform(exact, lambda n: n["first_word"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    fewest = F.array_min(F.transform("notices", lambda n: n["edits"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.when(fewest.isNull(), 0.0).otherwise(1 - fewest / 10).alias("score"),
    )
