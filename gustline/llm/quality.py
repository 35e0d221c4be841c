"""Line-first cleaning of texts.

Each line is judged on its own: lines made of symbols or shouting, navigation
menus and page boilerplate go.  So do lines that break off with an ellipsis,
where a page lists many such teasers; in other texts they are speech or prose.
A text that loses too much of itself this way is rejected, as is one that is
too short or mostly repeats itself.

Everything here is built-in Spark SQL, so rows never leave the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.words import read_table

# ASCII white space separates words.
SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
MARKS = "[#*$%&|<>!]"

LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated three-word windows
MOST_LOST = 0.5  # share of a text's characters that its failed lines may hold

# A line fails when more of its visible characters than this are symbols or
# exclamation marks, or when it has this many menu separators per word.  Fewer
# marks than the least are normal in short lines, such as calls and headings.
MOST_SYMBOLS = 0.1
LEAST_MARKS = 3
MENU_SEPARATORS = 0.3

# Share of a text's lines that break off before these count as teasers.
MOST_BROKEN_OFF = 0.3
ELLIPSIS = r"(\.\.\.|…)[ \t-\r]*$"

# Phrases of page furniture in English, French, German and Spanish; a short line
# that holds one is boilerplate.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here to", "enable javascript",
    "privacy policy", "sign up for our newsletter", "subscribe to our newsletter",
    "terms of service", "terms of use", "this site uses cookies",
    "accepter tous les cookies", "tous droits réservés", "cliquez ici pour", "activer javascript",
    "politique de confidentialité", "abonnez-vous à notre newsletter", "mentions légales",
    "conditions d'utilisation", "conditions générales d'utilisation", "ce site utilise des cookies",
    "alle cookies akzeptieren", "alle rechte vorbehalten", "klicken sie hier", "aktivieren sie javascript",
    "datenschutzerklärung", "newsletter abonnieren", "allgemeine geschäftsbedingungen",
    "nutzungsbedingungen", "diese website verwendet cookies", "diese seite verwendet cookies",
    "aceptar todas las cookies", "todos los derechos reservados", "haga clic aquí", "habilite javascript",
    "política de privacidad", "suscríbase a nuestro boletín", "aviso legal",
    "términos de uso", "condiciones de uso", "este sitio utiliza cookies",
)
BOILERPLATE_CHARS = 200


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def visible_chars(text: Column) -> Column:
    """How many characters of a text are not ASCII white space."""
    return F.length(F.array_join(F.split(text, SPACE), ""))


def windows_of(words: Column) -> Column:
    """Hash and place of every three-word window, equal windows side by side."""
    return F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    ))


def repeated_places(windows: Column) -> Column:
    """The places, in order, of windows that occur at least twice."""
    same = F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"])
                    | (w["hash"] == F.get(windows, i + 1)["hash"]))
    return F.sort_array(F.transform(same, lambda w: w["at"]))


def covered_words(places: Column) -> Column:
    """How many words the windows at ``places`` cover; each adds what the one before leaves."""
    new = F.transform(places, lambda at, i: F.coalesce(F.least(F.lit(3), at - F.get(places, i - 1)), F.lit(3)))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)


def any_phrase(text: Column) -> Column:
    """Whether a text holds a phrase of page furniture."""
    def search(plain: Column) -> Column:
        found = F.lit(False)
        for phrase in BOILERPLATE:
            found = found | plain.contains(phrase)
        return found

    return F.exists(F.array(F.lower(text)), search)  # lower-cased once


def bad_line(line: Column, furniture: Column, teasers: Column) -> Column:
    """True for lines of symbols and menus, with ``furniture`` for page boilerplate, with ``teasers`` for lines that break off."""
    marks, menu = F.regexp_count(line, F.lit(MARKS)), F.regexp_count(line, F.lit("[|>]"))
    return (
        ((marks >= LEAST_MARKS) & (marks > visible_chars(line) * MOST_SYMBOLS))
        | ((menu >= 2) & (menu > F.size(words_of(line)) * MENU_SEPARATORS))
        | (furniture & (F.length(line) <= BOILERPLATE_CHARS) & any_phrase(line))
        | (teasers & line.rlike(ELLIPSIS))
    )


def judge(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct ``into`` with the measures, the cleaned text and the verdict.

    Null texts count as empty: no words, and so rejected.  ``cleaned`` holds
    the lines that passed, in order.  A column already named ``into`` is
    replaced.  Texts are searched for marks, and their short lines together
    for phrases, first, so lines are only looked at where one can fail.
    """
    texts = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("whole"))
    split = texts.select(
        "*", words_of(F.col("whole")).alias("words"), F.split("whole", "\n", -1).alias("lines"),
        F.col("whole").rlike(MARKS).alias("marked"),
        (F.col("whole").contains("...") | F.col("whole").contains("…")).alias("ellipses"),
    )
    sorted_windows = split.select("*", windows_of(F.col("words")).alias("windows"))
    placed = sorted_windows.select("*", repeated_places(F.col("windows")).alias("places"))
    with_word = F.filter("lines", lambda line: line.rlike(r"[^ \t-\r]"))
    broken_off = F.size(F.filter("lines", lambda line: line.rlike(ELLIPSIS)))
    short_lines = F.array_join(F.filter("lines", lambda line: F.length(line) <= BOILERPLATE_CHARS), "\n")
    placed = placed.withColumns({
        "furniture": any_phrase(short_lines),
        "teasers": F.when(F.col("ellipses"), broken_off > MOST_BROKEN_OFF * F.size(with_word)).otherwise(False),
    })
    fails = lambda line: bad_line(line, F.col("furniture"), F.col("teasers"))
    measured = placed.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("whole", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.transform(F.array(with_word), lambda own: F.size(own) - F.size(F.array_distinct(own)))[0].cast("long").alias("n_dup_lines"),
        covered_words(F.col("places")).alias("n_repeat_words"),
        "whole", "lines", "furniture", "teasers",
        F.when(F.col("marked") | F.col("furniture") | F.col("teasers"), F.filter("lines", fails)).otherwise(
            F.array().cast("array<string>")).alias("bad"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    lost = visible_chars(F.array_join("bad", " ")) > MOST_LOST * F.col("word_chars")
    cleaned = F.when(F.size("bad") == 0, F.col("whole")).otherwise(
        F.array_join(F.filter("lines", lambda line: ~fails(line)), "\n"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = measured.select(
        "row", F.struct(*measures, cleaned.alias("cleaned"), failed.alias("base_failed"), (~failed & ~lost).alias("kept")).alias("verdict")
    )
    # Observed counts also stop a later filter on the verdict from being moved
    # below the steps above, where it would repeat them for every word.
    name = f"quality-{uuid.uuid4().hex}"
    observed = judged.observe(name, F.count("*").alias("texts"), F.count_if("verdict.kept").alias("kept"))
    own = [F.col("row")[name].alias(name) for name in docs.columns if name != into]
    return observed.select(*own, F.col("verdict").alias(into))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge(read_table(spark, tables, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[
        f"quality.{name}"
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    ])
