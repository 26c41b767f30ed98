"""Line-first cleaning of documents, with Spark's own functions only.

Rules on symbols, shouting, navigation, boilerplate and punctuation judge one
line at a time and remove the lines that fail. A document is rejected if it
fails the base counts or if too much of its text is gone. A document's lines
are never exploded into rows, so the work needs no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.expressions import let

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words
MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of words in repeated windows
MAX_SYMBOLS = 0.05  # of a line's characters other than white space
#: Symbols that ordinary writing uses: marks of headings, bullets and quotes at a
#: line's start, amounts of money, percentages, and "and" between words.
PLAIN_SYMBOLS = r"^\s*(?:#{1,6}|[*>])(?=\s)|[$](?=\d)|(?<=\d[ ]?)%|(?<=[\p{L}\p{N}] ?)&(?= ?[\p{L}\p{N}])"
MAX_LOST = 0.5  # of a document's characters in words
#: Phrases of page furniture, matched without regard to case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "we use cookies", "accept cookies", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "lorem ipsum", "click here to", "sign up for our newsletter",
    "skip to content", "skip to main content", "share on facebook", "alle rechte vorbehalten",
    "tous droits réservés", "todos los derechos reservados",
)
SEPARATOR = r"\s[|>»›•·/]\s"
MAX_SEPARATORS = 2  # menu separators standing alone in a line
#: Separators, or the words of boilerplate phrases, must be at least one in so
#: many of a line's words to condemn it: a long line may mention a policy.
WORDS_PER_MARK = 10
SHORT = 3  # words that may all be capitals
SENTENCE_MARK = r"[.!?,;:…。！？，、；：؟،।]"
LONGEST_UNMARKED = 15  # words that a line may have without any sentence mark


def line_fails(line: Column) -> Column:
    """Whether a line is symbol noise, shouting, a menu, page boilerplate or a
    long run of words without any sentence mark. Blank lines pass."""
    letters = F.length(F.translate(line, " \t\n\x0b\x0c\r", ""))
    symbols = lambda line: F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    parts = lambda pattern: F.size(F.split(F.trim(line), pattern))
    many = lambda marks: marks * WORDS_PER_MARK >= parts(WHITE)
    found = lambda low, phrase: (F.length(low) - F.length(F.replace(low, F.lit(phrase), F.lit("")))) / len(phrase)
    furniture = lambda low: reduce(add, [found(low, phrase) * len(phrase.split()) for phrase in BOILERPLATE])
    return (((symbols(line) > MAX_SYMBOLS * letters) & (symbols(F.regexp_replace(line, PLAIN_SYMBOLS, "")) > MAX_SYMBOLS * letters))
            | (~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}") & (parts(WHITE) > SHORT))
            | ((parts(SEPARATOR) > MAX_SEPARATORS + 1) & many(parts(SEPARATOR) - 1))
            | let(F.lower(line), lambda low: reduce(or_, [F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE])
                  & many(furniture(low)))
            | (~line.rlike(SENTENCE_MARK) & (parts(WHITE) > LONGEST_UNMARKED)))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight that occur twice or more. Most
    texts have none, which a distinct count of the windows' hashes shows. In
    the others, equal windows are neighbours once the hashes are sorted, so
    the time is n log n in a text's length."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def starts(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        found = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(F.sort_array(placed), starts), covered))

    return F.when(F.size(words) > WINDOW, let(hashes, counted)).otherwise(0)


def judge(text: Column) -> Column:
    """Struct of a text's counts (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``), ``base_failed``, ``cleaned`` (the
    text without failed lines) and ``kept``. A null text counts as empty and
    fails."""

    def judged(text: Column, lines: Column, words: Column, repeated: Column, cleaned: Column, size: Column) -> Column:
        with_words = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        n_words = F.size(words).cast("long")
        base_failed = (n_words < MIN_WORDS) | (repeated * 100 > n_words * MAX_REPEATED)
        return F.struct(
            n_words.alias("n_words"), size.alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(with_words) - F.size(F.array_distinct(with_words))).cast("long").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"), base_failed.alias("base_failed"), cleaned.alias("cleaned"),
            (~base_failed & ((cleaned == text) | (chars(cleaned) >= size * (1 - MAX_LOST)))).alias("kept"))

    chars = lambda x: F.length(F.translate(x, " \t\n\x0b\x0c\r", "")).cast("long")
    clean = lambda lines: F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n")
    return let(F.coalesce(text, F.lit("")), lambda text:
               let(F.split(text, "\n"), lambda lines:
                   let(F.filter(F.split(text, WHITE), lambda word: word != ""), lambda words:
                       let(repeated_words(words).cast("long"), lambda repeated:
                           let(clean(lines), lambda cleaned:
                               let(chars(text), lambda size: judged(text, lines, words, repeated, cleaned, size)))))))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failed lines taken out of ``text`` and
    ``n_chars`` brought up to date. Every row is judged by itself, so repeated
    rows fare alike; all columns stay, an empty table stays empty."""
    # Spark would judge each text twice for a condition after the select: once to test it, once for the result.
    passed = F.filter(F.array(judge(F.col("text"))), lambda verdict: verdict["kept"])
    checked = docs.select(F.struct("*").alias("doc"), F.explode(passed).alias("verdict"))
    new = {"text": F.col("verdict.cleaned"), "n_chars": F.length("verdict.cleaned").cast("long")}
    return checked.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])
