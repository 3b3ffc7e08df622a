"""Rule-based text quality: repetition limits and distribution divergence.

Two histograms describe a document: its characters by class, and how often
the most common words of its language occur in it. Prose of one language has
nearly the same shares in every document; shouting, tables, symbol noise and
word lists do not. Each histogram is compared with a reference for the language
by Jensen-Shannon distance, and a document too far from either reference is
rejected. Short texts are too noisy to compare and are left alone, as are
languages without a word list.

References start from what is known of written prose and are then fitted to the
corpus: each is the mean over the different histograms near that start. Junk lies
far from it, so it moves no reference, however much of it there is, and a text
does not become the norm by being repeated.

Everything is worked out inside the row with built-in functions; only the
histograms are shuffled, after copies are folded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.common import WHITE_SPACE, bound, read, stored, words

# The most common words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "des", "ist", "ein"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "un", "no"),
}
N_COMMON = 12
N_CLASSES = 6
# Prose in these languages: shares of upper-case letters, other letters, digits, white space, symbols and the rest.
PROSE_CLASSES = (0.03, 0.78, 0.01, 0.16, 0.001, 0.019)
# The most common word is about one in twenty, and the r-th about an r-th of that (Zipf's law).
PROSE_WORDS = tuple(0.05 / r for r in range(1, N_COMMON + 1))
PROSE = (PROSE_CLASSES, (*PROSE_WORDS, 1 - sum(PROSE_WORDS)))
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# Shares are told apart, and averaged, in steps of one ten-thousandth.
SHARE_STEPS = 10_000


@dataclass(frozen=True)
class Divergence:
    """Limits of the comparison with the language references.

    A document is compared from ``min_words`` words on, and rejected when the
    distance of its character classes exceeds ``max_class_distance`` or that
    of its common words exceeds ``max_word_distance`` (both 0 to 1).
    """

    min_words: int = 50
    max_class_distance: float = 0.21
    max_word_distance: float = 0.26


def _left(text: Column, pattern: str) -> Column:
    """Code points of ``text`` outside runs of ``pattern``."""
    return F.length(F.regexp_replace(text, f"[{pattern}]+", "")).cast("long")


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur twice or more, first occurrences included."""

    def covered(runs: Column) -> Column:
        numbered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twin = lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"])
            return F.sort_array(F.filter(
                F.transform(s, lambda x, j: F.when(F.coalesce(twin(x, j), F.lit(False)), x["i"])), lambda i: i.isNotNull()))

        steps = lambda p: F.transform(p, lambda x, j: F.least(F.lit(window), F.coalesce(x - F.get(p, j - 1), F.lit(window))))
        count = bound(bound(numbered, starts), lambda p: F.aggregate(steps(p), F.lit(0), lambda a, x: a + x))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(count)

    def runs_of(h: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(h) - window)
        return F.transform(first, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]))

    found = bound(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: bound(runs_of(h), covered))
    return F.when(F.size(tokens) > window, found).otherwise(F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(f"[^{WHITE_SPACE}]")))
    return bound(F.transform(lines, lambda x: F.xxhash64(x)), lambda h: F.size(h) - F.size(F.array_distinct(h))).cast("long")


def characters(text: Column) -> Column:
    """Struct of code points by class: ``total``, ``upper``-case letters, ``other`` than letters,
    and of those ``digits``, white ``space`` and ``symbols``. Letters are cut out once, since
    every further class lies in what remains."""
    return bound(F.regexp_replace(text, r"\p{L}+", ""), lambda rest: F.struct(
        F.length(text).cast("long").alias("total"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("upper"),
        F.length(rest).cast("long").alias("other"),
        (F.length(rest) - _left(rest, r"\p{Nd}")).alias("digits"),
        (F.length(rest) - _left(rest, WHITE_SPACE)).alias("space"),
        (F.length(rest) - _left(rest, SYMBOLS)).alias("symbols"),
    ))


def class_shares(n: Column) -> Column:
    """Shares of upper-case letters, other letters, digits, white space, symbols and the rest."""
    parts = [n["upper"], n["total"] - n["other"] - n["upper"], n["digits"], n["space"], n["symbols"],
             n["other"] - n["digits"] - n["space"] - n["symbols"]]
    return F.array(*[p / F.greatest(n["total"], F.lit(1)) for p in parts])


def common_word_shares(tokens: Column, common: Column) -> Column:
    """Share of each word in ``common`` among ``tokens``, then that of all other words."""
    n = F.greatest(F.size(tokens), F.lit(1))
    return bound(common, lambda c: bound(F.filter(tokens, lambda w: F.array_contains(c, w)), lambda known: F.array_append(
        F.transform(c, lambda x: (F.size(known) - F.size(F.array_remove(known, x))) / n), 1 - F.size(known) / n)))


def measures(text: Column, lang: Column) -> Column:
    """Struct of the counts and histograms of a text; NULL counts as empty.

    ``common`` is NULL for languages without a word list.
    """
    text = F.coalesce(text, F.lit(""))
    lists = _per_language(lang, {k: F.array(*map(F.lit, v)) for k, v in COMMON_WORDS.items()})
    return bound(words(text), lambda w: bound(characters(text), lambda n: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (n["total"] - n["space"]).alias("word_chars"),
        n["symbols"].alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        class_shares(n).alias("classes"),
        F.when(lists.isNotNull(), common_word_shares(w, lists)).alias("common"),
    )))


def base_failed(m: Column) -> Column:
    """Too short, or too many words inside repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (root of the divergence in bits) of two histograms, 0 to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def _per_language(lang: Column, values: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for name, value in sorted(values.items()):
        chosen = F.when(lang == name, value).otherwise(chosen)
    return chosen


def language_references(measured: DataFrame, limits: Divergence) -> dict[str, tuple]:
    """Mean class and common-word shares per listed language, over the different histograms of its texts.

    ``measured`` has ``lang`` and the struct ``m``. Only texts long enough to
    compare that pass the base rules and are within ``limits`` of common prose
    take part. A language without such a text keeps common prose as its reference.
    """
    m, lang = F.col("m"), F.col("lang")
    start = dict.fromkeys(COMMON_WORDS, PROSE)
    fit = measured.where((m["n_words"] >= limits.min_words) & lang.isin(*COMMON_WORDS) & ~base_failed(m)).where(
        bound(distances(m, lang, start, limits.min_words), lambda far: typical(far, limits)))
    steps = lambda name: F.transform(m[name], lambda x: F.round(x * SHARE_STEPS).cast("short")).alias(name)
    different = fit.select("lang", steps("classes"), steps("common")).distinct()
    # Sums of whole steps are exact, so the order in which partial sums meet does not show.
    mean = lambda name, n: F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(n)]).alias(name)
    means = different.groupBy("lang").agg(mean("classes", N_CLASSES), mean("common", N_COMMON + 1)).collect()
    return start | {r.lang: ([x / SHARE_STEPS for x in r.classes], [x / SHARE_STEPS for x in r.common]) for r in means}


def distances(m: Column, lang: Column, references: dict[str, tuple], min_words: int) -> Column:
    """Struct ``classes``, ``common`` of distances to the references of ``lang``; NULL where none apply."""
    reference = lambda i: _per_language(lang, {k: F.array(*map(F.lit, r[i])) for k, r in references.items()})
    return F.when((m["n_words"] >= min_words) & lang.isin(*references), F.struct(
        js_distance(m["classes"], reference(0)).alias("classes"), js_distance(m["common"], reference(1)).alias("common")))


def typical(far: Column, limits: Divergence) -> Column:
    """Near both references, or not comparable."""
    near = (far["classes"] <= limits.max_class_distance) & (far["common"] <= limits.max_word_distance)
    return F.coalesce(near, F.lit(True))


def quality_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   limits: Divergence = Divergence()) -> DataFrame:
    """Measures and verdict per row of ``docs``: the id, the base counts,
    ``base_failed``, ``class_distance``, ``word_distance`` and ``kept``.

    NULL and empty texts have no words and fail the base rules. With a NULL or
    unlisted language only the base rules apply. Repeated rows are judged
    alike, other columns are not looked at, and an empty table gives an empty
    result. Texts are read once: references and verdicts both come from the
    stored measures.
    """
    m = F.col("m")
    measured = stored(docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), measures(F.col(text_col), F.col(lang_col)).alias("m"),
    ), "quality-measures")
    far = distances(m, F.col("lang"), language_references(measured, limits), limits.min_words)
    return measured.withColumn("far", far).select(
        F.col("id").alias(id_col), "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        base_failed(m).alias("base_failed"), (~base_failed(m) & typical(F.col("far"), limits)).alias("kept"),
        F.col("far.classes").alias("class_distance"), F.col("far.common").alias("word_distance"),
    )


def good_documents(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                   limits: Divergence = Divergence()) -> DataFrame:
    """Rows of ``docs`` that ``quality_report`` would keep, with all their columns and no shuffle of texts.

    Measuring a text costs far more than writing it, so the rows are stored
    with their measures and judged from there.
    """
    m, lang = F.col("m"), F.col("lang")
    measured = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(lang_col).alias("lang"),
        measures(F.col(text_col), F.col(lang_col)).alias("m"),
    ), "measured-documents")
    far = distances(m, lang, language_references(measured, limits), limits.min_words)
    return measured.where(~base_failed(m) & bound(far, lambda x: typical(x, limits))).select("row.*")


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read(spark, root, "documents"))
