"""Line-first cleaning: judge every line, drop the failures, then reject documents that lost too much.

A line is dropped when it is navigation (separator-joined labels), a run of symbols, shouting,
known boilerplate, or neither ends like a sentence nor runs on in the next line. A document is kept when it passes the base
rules (enough words, little repetition) and its remaining lines hold enough of its characters.
Everything is one projection of built-in functions: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
GAPS = r"[\x20\x09-\x0D]+"
#: What a text or line with a word holds.
WORDED = r"[^\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Symbols, and the separators of menus, breadcrumb trails and tag lists.
MARKS = SYMBOLS + "»›•·"
#: A sentence's last characters, closing quotes and brackets included: the marks of many scripts, and
#: the letters of Thai and Lao, which put none.
SENTENCE_END = r"""[.!?…。！？:;।॥؟۔؛։።။།។\u0E01-\u0EFF]["'”’»)\]]*$"""
#: Phrases of page furniture, matched in lower case.
BOILERPLATE = (
    "accept cookies", "all cookies", "cookie policy", "enable javascript", "javascript is disabled",
    "privacy policy", "terms of use", "terms of service", "sign in to", "log in to", "subscribe to our",
    "click here", "read more", "share this", "lorem ipsum", "skip to content", "back to top",
)

#: Lines of which such phrases are a smaller part are prose that mentions them.
FURNITURE_SHARE = 3
#: Prose wrapped at a fixed width has lines of at least this length, and none over the other.
WRAPPED_CHARS, MAX_WIDTH = 40, 100
WINDOW = 8


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAPS), lambda w: w != "")


def _covered(places: Column) -> Column:
    """Words covered by windows that start at the sorted ``places``."""
    steps = F.transform(
        places,
        lambda p, i: F.when(i + 1 < F.size(places), F.least(F.get(places, i + 1) - p, F.lit(WINDOW))).otherwise(WINDOW),
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def _repeated_places(grams: Column) -> Column:
    """Sorted places whose value occurs more than once."""
    ranked = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        same = F.filter(
            rows,
            lambda r, i: (F.get(rows, i - 1)["g"] == r["g"]).eqNullSafe(True) | (F.get(rows, i + 1)["g"] == r["g"]).eqNullSafe(True),
        )
        return F.sort_array(F.transform(same, lambda r: r["i"]))

    return bound(ranked, repeated)


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text, first ones included."""

    def doubled(hashes: Column, span: int) -> Column:
        """Hashes of windows twice as long as the ``span`` words that ``hashes`` cover."""
        return bound(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + span))))

    def windows(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        for span in (1, 2, 4):
            hashes = doubled(hashes, span)
        return F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def covered(grams: Column) -> Column:
        unique = F.size(F.array_distinct(grams)) == F.size(grams)
        return F.when(unique, F.lit(0).cast("long")).otherwise(bound(_repeated_places(grams), _covered))

    return bound(bound(words, windows), covered)


def _count(text: Column, characters: str) -> Column:
    """Occurrences of ``characters``; most texts hold none, which the first search tells cheaply."""
    held = F.length(text) - F.length(F.translate(text, characters, ""))
    return F.when(text.rlike(f"[{characters}]"), held).otherwise(0)


def _runs_on(body: Column, following: Column, width: Column) -> Column:
    """Whether a sentence goes on in the ``following`` line: in lower case, or because its first word
    did not fit into the ``width`` of the text."""
    word = F.length(F.regexp_extract(following, r"^[^\x20\x09-\x0D]+", 0))
    wrapped = (width <= MAX_WIDTH) & (word > 0) & (F.length(body) + 1 + word > width)
    return F.coalesce((F.length(body) >= WRAPPED_CHARS) & (following.rlike(r"^[\x20\x09-\x0D]*\p{Ll}") | wrapped), F.lit(False))


def line_passes(line: Column, following: Column, width: Column) -> Column:
    """Whether one line reads like text, given the next line and the length of the text's longest one.
    Lines without a word pass: they only set paragraphs apart."""

    def judged(body: Column) -> Column:
        marked = bound(_count(body, MARKS), lambda marks: (marks >= 2) & (marks * 4 > F.size(words_of(body))))
        shouted = ~body.rlike(r"\p{Ll}") & body.rlike(r"\p{Lu}.* ")
        longest = FURNITURE_SHARE * sum(map(len, BOILERPLATE))
        phrases = lambda low: sum(F.when(low.contains(phrase), len(phrase)).otherwise(0) for phrase in BOILERPLATE)
        furniture = F.when(F.length(body) <= longest, FURNITURE_SHARE * bound(F.lower(body), phrases) >= F.greatest(F.length(body), F.lit(1))).otherwise(False)
        ended = F.substring(body, -4, 4).rlike(SENTENCE_END) | _runs_on(body, following, width)
        return (body == "") | (ended & ~marked & ~shouted & ~furniture)

    return bound(F.btrim(line, F.lit(BLANKS)), judged)


def _passing(lines: Column) -> Column:
    """The lines that read like text."""
    longest = F.array_max(F.transform(lines, lambda x: F.length(x)))
    return bound(longest, lambda width: F.filter(lines, lambda x, i: line_passes(x, F.get(lines, i + 1), width)))


def measured(
    docs: DataFrame, text: str = "text", min_words: int = 20, max_repeated: int = 30, min_left: float = 0.5
) -> DataFrame:
    """``docs`` with its measures, verdict and cleaned text in one struct column ``quality``.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeated`` per cent of them
    in repeated windows), ``n_lines``, ``n_lines_dropped``, ``kept`` and ``cleaned``. A document is
    kept if it passes the base rules and the characters of its words in the lines that pass are at
    least ``min_left`` of all. A null text counts as empty and is rejected. Repeated rows are judged
    alike. Other columns stay as they are; an input column called ``quality`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def with_lines(words: Column, lines: Column, good: Column) -> Column:
        worded = F.filter(lines, lambda x: x.rlike(WORDED))
        chars = F.length(F.array_join(words, ""))
        n = F.size(words).cast("long")

        def verdict(repeated: Column) -> Column:
            failed = (n < min_words) | (100 * repeated > max_repeated * n)
            left = F.length(F.translate(F.array_join(good, ""), BLANKS, ""))
            whole_left = F.size(good) == F.size(lines)
            return F.struct(
                n.alias("n_words"),
                chars.cast("long").alias("word_chars"),
                _count(whole, SYMBOLS).cast("long").alias("n_symbols"),
                (F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"),
                repeated.alias("n_repeat_words"),
                failed.alias("base_failed"),
                F.size(lines).alias("n_lines"),
                (F.size(lines) - F.size(good)).alias("n_lines_dropped"),
                (~failed & (whole_left | (left >= min_left * chars))).alias("kept"),
                F.when(whole_left, whole).otherwise(F.array_join(good, "\n")).alias("cleaned"),
            )

        return bound(repeated_words(words), verdict)

    value = bound(
        words_of(whole),
        lambda words: bound(
            F.split(whole, "\n"),
            lambda lines: bound(_passing(lines), lambda good: with_lines(words, lines, good)),
        ),
    )
    return docs.withColumn("quality", value)


def cleaned(docs: DataFrame, **rules) -> DataFrame:
    """The documents that pass, with failing lines removed and ``n_chars`` recounted if present."""
    judged = measured(docs, **rules)
    others = [c for c in docs.columns if c not in ("text", "quality")]
    # Unlike a condition, which Spark would work out once more before the columns, a generator judges each text once.
    passed = F.explode(F.filter(F.array("quality"), lambda q: q["kept"])).alias("_passed")
    out = judged.select(*others, *([docs["quality"]] if "quality" in docs.columns else []), passed).withColumn("text", F.col("_passed.cleaned"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
