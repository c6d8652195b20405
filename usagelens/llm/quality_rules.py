"""Quality rules for texts as one projection of Spark expressions.

``RULES`` is a table of thresholds: each row names a measure and the range in which a text passes.
``quality`` compiles the table and the measures into a single select without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WORD_PATTERN

#: Frequent words by language.
STOP_WORDS = {
    "en": ("a", "and", "in", "is", "of", "that", "the", "this", "to", "with"),
    "de": ("das", "den", "der", "die", "ein", "ist", "mit", "und", "von", "zu"),
    "fr": ("de", "des", "du", "et", "la", "le", "les", "que", "qui", "un"),
    "es": ("como", "con", "el", "en", "los", "no", "por", "se", "una", "y"),
    "it": ("che", "da", "di", "e", "i", "il", "non", "per", "si", "sono"),
    "pt": ("as", "com", "do", "em", "não", "o", "os", "para", "um", "uma"),
    "nl": ("dat", "een", "het", "niet", "op", "te", "van", "voor", "ze", "zijn"),
}
#: Texts with more bytes a character are in a script that none of these languages uses.
LATIN_BYTES = 1.5
SYMBOLS = "#*$%&|<>"

#: Measure, least and greatest value of a text that is kept; None leaves a side open.
RULES = (
    ("word_length", 2.0, 14.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_share", 0.01, None),
    ("repeated_line_share", None, 0.5),
)
#: Base rules: fewest words, and the largest percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words inside windows of ``size`` words that occur at least twice in the array ``words``.

    Windows are compared by hash. Sorting them brings equal ones together, so the cost stays near
    the length of the text however repetitive it is.
    """
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda done, at: F.struct(
            (done["n"] + at + size - F.greatest(at, done["end"])).alias("n"),
            (at + size).alias("end")))["n"]

    def twice(ordered: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(ordered, k)["hash"] == x["hash"], F.lit(False))
        found = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return covered(F.array_sort(F.transform(found, lambda x: x["at"])))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda x, at: F.struct(x.alias("hash"), at.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(F.sort_array(placed), twice))

    def hashed(codes: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(codes) - (size - 1))
        return _let(F.transform(first, lambda i: F.xxhash64(F.slice(codes, i, size))), count)

    return F.when(F.size(words) < size, 0).otherwise(
        _let(F.transform(words, lambda word: F.xxhash64(word)), hashed)).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts of ``text``, which must not be null."""
    def removed(characters: str) -> Column:
        return F.char_length(F.translate(text, characters, ""))

    def of_words(words: Column) -> Column:
        known = sorted({word for own in STOP_WORDS.values() for word in own})
        stops = F.filter(words, lambda word: F.lower(word).isin(*known))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(stops).cast("long").alias("n_stop_words"),
            repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
        removed(" \t\n\x0b\f\r").cast("long").alias("word_chars"),
        (F.octet_length(text) <= LATIN_BYTES * F.char_length(text)).alias("latin"),
        (F.char_length(text) - removed(SYMBOLS)).cast("long").alias("n_symbols"))


def _passes(rules: tuple[tuple[str, float | None, float | None], ...],
            ratios: dict[str, Column]) -> Column:
    """The table of rules as one condition."""
    sides = [ratios[name] >= low for name, low, _ in rules if low is not None]
    sides += [ratios[name] <= high for name, _, high in rules if high is not None]
    return reduce(lambda a, b: a & b, sides, F.lit(True))


def quality(docs: DataFrame, rules: tuple[tuple[str, float | None, float | None], ...] = RULES,
            id_col: str = "doc_id", text_col: str = "text",
            lang_col: str | None = None) -> DataFrame:
    """Measure every text and say whether it is kept.

    Returns per row its id, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    windows of eight that occur twice), ``base_failed`` (too short or too repetitive) and
    ``kept`` (that passed, and so did every rule). A null text counts as empty, and fails.

    Stop words say nothing about a language without a list, so ``stop_word_share`` is 1 there: if
    ``lang_col`` names another language, or names none and the text is not in Latin script.
    """
    lang = F.col(lang_col) if lang_col else F.lit(None).cast("string")
    measured = docs.select(F.col(id_col).alias("id"), measures(
        F.coalesce(F.col(text_col), F.lit(""))).alias("m"), lang.isin(*STOP_WORDS).alias("listed"))
    counts = measured.select("id", "m.words.*", "m.word_chars", "m.n_symbols", "m.lines.*",
                             F.coalesce("listed", "m.latin").alias("covered"))
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "word_length": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "stop_word_share": F.when(F.col("covered"), F.col("n_stop_words") / per_word).otherwise(1.0),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counts.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", failed.alias("base_failed"),
        (~failed & _passes(rules, ratios)).alias("kept"))
