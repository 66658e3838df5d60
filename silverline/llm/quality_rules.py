"""Quality rules from text statistics and from distance to typical text of each language.

Everything is a built-in column function, so the work stays in Spark's own operators.
A document's shares of character classes and of common words are compared with the
averages of each language by Jensen-Shannon distance; far from every language means
junk, such as shouted text, tables or symbol runs.
"""

from __future__ import annotations

from functools import reduce
from math import log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.session import scratch_dir

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "was", "that", "for", "with",
    "der", "die", "und", "das", "den", "nicht", "von", "ist", "mit", "sich",
    "le", "la", "les", "des", "et", "est", "un", "une", "que", "dans",
    "el", "los", "las", "y", "en", "por", "con", "para", "una", "de",
)

#: Distances up to these count as typical; word distances have stricter limits where a language uses the common words.
CHAR_LIMIT, WORD_LIMIT = 0.3, 0.6
#: A language with a smaller share of common words is not judged by their absence.
LEAST_COMMON = 0.05
#: Shorter texts are not compared: their shares are too uncertain.
LEAST_CHARS, LEAST_WORDS = 200, 50


def _removed(text: str | Column, characters: str) -> Column:
    """How many of these characters the text holds."""
    column = F.col(text) if isinstance(text, str) else text
    kept = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, column)
    return F.char_length(column) - F.char_length(kept)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Word, symbol and repetition counts per document, with its character and word shares.

    Words are parted by white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_repeat_words`` the words inside three-word windows that
    the text holds twice or more. NULL is an empty text: all its counts are 0.
    """
    text = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    vowels, others = "aeiou", "bcdfghjklmnpqrstvwxyz"
    classes = "v" * 5 + "c" * 21 + "U" * 26 + "0" * 10
    parts = text.select(
        "*", F.filter(F.split("text", "[ \t-\r]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \t-\r]")).alias("lines"),
        F.translate("text", vowels + others + (vowels + others).upper() + "0123456789", classes).alias("classes"))
    parts = parts.select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.when(F.size("words") > 2, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
            F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).alias("windows"),
        F.concat(F.lit(" "), F.array_join(F.filter(F.transform("words", lambda w: F.lower(w)),
                                                   lambda w: w.isin(*COMMON_WORDS)), "  "), F.lit(" ")).alias("common"))
    parts = parts.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    parts = parts.withColumn("starts", F.sort_array(F.transform(F.filter(
        "sorted", lambda p, k: F.coalesce(p["h"] == F.get("sorted", k - 1)["h"], F.lit(False))
        | F.coalesce(p["h"] == F.get("sorted", k + 1)["h"], F.lit(False))), lambda p: p["i"])))
    repeated = F.aggregate(
        F.transform("starts", lambda s, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - s, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    n_chars = F.char_length("text")
    counts = [_removed("classes", c) for c in "vcU0"] + [_removed("classes", SPACE), _removed("classes", ".,;:!?'\"()-"),
                                                         _removed("classes", SYMBOLS)]
    word_counts = [(F.octet_length("common") - F.octet_length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
                   for w in COMMON_WORDS]
    return parts.select(
        "id", "lang", "n_words", F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _removed("text", SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words"), n_chars.alias("n_chars"),
        F.array(*[c.cast("double") for c in counts]).alias("char_counts"), F.array(*word_counts).alias("word_counts"),
    ).withColumnRenamed("id", id_col)


def _shares(counts: str, total: str) -> Column:
    """Counts as shares of the total, with what they leave as a last share."""
    whole = F.greatest(F.col(total), F.lit(1)).cast("double")
    rest = whole - F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(F.greatest(rest, F.lit(0.0)))), lambda n: n / whole)


def _distance(shares: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of an array of shares to fixed ones."""
    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    other = F.array(*[F.lit(float(x)) for x in reference])
    return F.sqrt(F.greatest(F.aggregate(F.zip_with(shares, other, part), F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def language_references(statistics: DataFrame) -> dict[str, dict[str, list[float]]]:
    """Average shares of each language over all its documents long enough to compare."""
    long = statistics.where((F.col("n_words") >= LEAST_WORDS) & (F.col("n_chars") >= LEAST_CHARS) & F.col("lang").isNotNull())
    rows = []
    for name in ("char_shares", "word_shares"):
        rows += long.select("lang", F.posexplode(name)).groupBy("lang", "pos").agg(F.avg("col").alias("share")).select(
            "lang", F.lit(name), "pos", "share").orderBy("lang", "pos").collect()
    found: dict[str, dict[str, list[float]]] = {}
    for lang, name, _, share in rows:
        found.setdefault(lang, {}).setdefault(name, []).append(share)
    return found


def word_limits(statistics: DataFrame, references: dict[str, dict[str, list[float]]]) -> dict[str, float]:
    """Largest typical word distance of each language that uses the common words.

    It lies three quartile ranges above the upper quartile of the language's own long
    documents, but always below the distance of a text without any common word, and not
    far below it, since short texts vary more than long ones.
    """
    judged = {lang: r["word_shares"] for lang, r in references.items() if 1 - r["word_shares"][-1] >= LEAST_COMMON}
    if not judged:
        return {}
    own = F.coalesce(*[F.when(F.col("lang") == lang, _distance("word_shares", shares)) for lang, shares in judged.items()])
    long = statistics.where((F.col("n_words") >= LEAST_WORDS) & (F.col("n_chars") >= LEAST_CHARS) & F.col("lang").isin(*judged))
    limits = {}
    for lang, (low, high) in long.groupBy("lang").agg(F.percentile_approx(own, [0.25, 0.75])).collect():
        rest = judged[lang][-1]
        middle = (1 + rest) / 2
        without = sqrt((1 - rest - log2(middle) + (rest * log2(rest / middle) if rest > 0 else 0.0)) / 2)
        limits[lang] = min(max(high + 3 * (high - low), 0.75 * without), 0.95 * without)
    return limits


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``text_statistics`` with base_failed, the least distances to any language, and kept.

    ``base_failed`` marks texts under 50 words, or with over half of their words
    repeated. ``kept`` is false for those and for texts that are far from the typical
    text of every language. A language that hardly uses the common words vouches only for
    the words of its own and of unlabelled texts. Short texts and tables without language
    labels are not compared and have NULL distances. Statistics are stored in the session's shared
    folder, since the averages and the verdicts both read them.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "text-statistics")
    text_statistics(docs, id_col, text_col, lang_col).select(
        "*", _shares("char_counts", "n_chars").alias("char_shares"), _shares("word_counts", "n_words").alias("word_shares"),
    ).drop("char_counts", "word_counts").write.parquet(folder)
    stored = spark.read.parquet(folder)
    references = language_references(stored)
    limits = word_limits(stored, references)
    compared = (F.col("n_words") >= LEAST_WORDS) & (F.col("n_chars") >= LEAST_CHARS)

    def distances(name: str) -> Column:
        found = [_distance(name, r[name]) for r in references.values()]
        return F.when(compared, F.array(*found)) if found else F.lit(None).cast("array<double>")

    def typical_words(k: int, lang: str) -> Column:
        near = F.get("word_distances", F.lit(k)) <= limits.get(lang, WORD_LIMIT)
        return near if lang in limits else near & F.coalesce(F.col("lang") == lang, F.lit(True))

    judged = stored.select("*", F.array_min(distances("char_shares")).alias("char_distance"),
                           distances("word_shares").alias("word_distances"),
                           ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"))
    words = reduce(lambda a, b: a | b, [typical_words(k, lang) for k, lang in enumerate(references)], F.lit(False))
    typical = F.coalesce(F.col("char_distance") <= CHAR_LIMIT, F.lit(True)) & (F.col("word_distances").isNull() | words)
    return judged.select("*", F.array_min("word_distances").alias("word_distance"), (~F.col("base_failed") & typical).alias(
        "kept")).drop("char_shares", "word_shares", "word_distances")
