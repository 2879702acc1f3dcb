"""Quality rules for documents: simple counts and divergence from the language.

Beside plain rules on length and repetition, a document's make-up is compared with that
of its language: the shares of kinds of characters, and the shares of common words.
The distance is the Jensen-Shannon distance, from 0 (alike) to 1 (nothing shared).
Short texts have no settled make-up, so the comparison asks for a minimum length, and
a language with few sound documents has no reference.  How far common words stray depends
on the language and, as short texts stray further, on the length, so the limit of that
distance follows from the sound documents of the same language and length.

All of it is column expressions; texts stay in the JVM, and only a small row of counts
for each document is stored between the passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_key

SPACES = "[ \\t-\\r]"
SYMBOLS = "#*$%&|<>"
# Frequent short words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "was", "for", "with",
    "der", "die", "und", "von", "zu", "das", "mit", "den", "ist", "ein",
    "le", "la", "les", "et", "des", "est", "une", "dans", "que", "pour",
    "el", "los", "del", "y", "en", "por", "con", "una", "las", "se")
CHARACTER_KINDS = ("lower", "space", "upper", "digit", "letter", "symbol", "other")

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Words a text needs before its make-up is compared, and sound documents a language needs.
COMPARED_FROM_WORDS = 50
REFERENCE_DOCUMENTS = 20
# Distance beyond which a document's characters are unlike its language.
MOST_CHARACTER_DISTANCE = 0.3
# Its words are unlike it from so many interquartile ranges above the upper quartile on, but
# never below a distance that also a language with hardly any common words has now and then.
WORD_RANGES = 1.5
LEAST_WORD_LIMIT = 0.15
# Each length class reaches to twice the length of the one before; the last is open.
LAST_LENGTH_CLASS = 4


def _repeated_words(hashes: Column, ordered: Column) -> Column:
    """Words covered by windows whose hash occurs again; ``ordered`` has (hash, place)."""
    def equal(at: Column, value: Column) -> Column:
        return F.coalesce(F.get(ordered, at)["hash"] == value, F.lit(False))

    again = F.filter(ordered, lambda e, i: equal(i - 1, e["hash"]) | equal(i + 1, e["hash"]))
    places = F.sort_array(F.transform(again, lambda e: e["place"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered"))
    return F.aggregate(places, start, lambda acc, place: F.struct(
        place.alias("last"),
        (acc["covered"] + F.least(F.lit(3), place - acc["last"])).alias("covered")))["covered"]


def counts(docs: DataFrame) -> DataFrame:
    """One small row of counts for each document.

    Each step is a projection of its own that later ones use more than once, so no
    text is scanned twice for the same thing.
    """
    text = F.coalesce("text", F.lit(""))
    step = docs.select("doc_id", text_key().alias("row_key"), "lang", text.alias("text"))
    step = step.withColumn("words", F.filter(F.split("text", SPACES + "+"), lambda w: w != "")) \
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t-\\r]")))
    # What is left of the text as one kind of characters after another is taken out.
    left = "text"
    for name, kind in (("lower", "[a-z]+"), ("space", SPACES + "+"), ("upper", "[A-Z]+"),
                       ("digit", "[0-9]+"), ("letter", "\\p{L}+"), ("symbol", f"[{SYMBOLS}]+")):
        step = step.withColumn(f"no_{name}", F.regexp_replace(left, kind, "")) \
            .withColumn(f"n_{name}", F.length(left) - F.length(f"no_{name}"))
        left = f"no_{name}"
    size = F.size("words")
    step = step.withColumn("n_other", F.length(left)).withColumn("hashes", F.when(
        size >= 3, F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(
            F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
        .otherwise(F.array().cast("array<bigint>")))
    step = step.withColumn("common", F.filter("words", lambda w: w.isin(*COMMON_WORDS))) \
        .withColumn("ordered", F.when(
            F.size(F.array_distinct("hashes")) < F.size("hashes"),
            F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"),
                                                                     i.alias("place")))))
            .otherwise(F.array().cast("array<struct<hash:bigint,place:int>>")))
    found = [(F.size("common") - F.size(F.array_remove("common", word))) for word in COMMON_WORDS]
    return step.select(
        "doc_id", "row_key", "lang", size.cast("long").alias("n_words"),
        (F.length("text") - F.col("n_space")).cast("long").alias("word_chars"),
        F.col("n_symbol").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("hashes"), F.col("ordered")).cast("long").alias("n_repeat_words"),
        F.array(*[F.col(f"n_{kind}") for kind in CHARACTER_KINDS]).alias("characters"),
        F.array(*found, size - F.size("common")).alias("word_counts"))


def shares(histogram: str) -> Column:
    """A histogram as shares of its sum (all 0 if it is empty)."""
    total = F.aggregate(histogram, F.lit(0), lambda a, x: a + x)
    return F.transform(histogram, lambda x: F.when(total > 0, x / total).otherwise(F.lit(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two arrays of shares, in base 2."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    both = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def references(counted: DataFrame) -> DataFrame:
    """The mean shares of each language over all its documents that pass the plain rules."""
    def mean(name: str, size: int) -> Column:
        return F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(size)])

    return counted.where(~F.col("base_failed")).groupBy("lang").agg(
        mean("characters", len(CHARACTER_KINDS)).alias("language_characters"),
        mean("word_shares", len(COMMON_WORDS) + 1).alias("language_words"),
        F.count(F.lit(1)).alias("documents")) \
        .where(F.col("documents") >= REFERENCE_DOCUMENTS).drop("documents")


def _length_class() -> Column:
    return F.least(F.floor(F.log2(F.col("n_words") / COMPARED_FROM_WORDS)).cast("int"),
                   F.lit(LAST_LENGTH_CLASS))


def word_limits(sound: DataFrame, word_ranges: float = WORD_RANGES) -> DataFrame:
    """The largest usual word distance of each language, by length class.

    ``sound`` has lang, n_words and word_distance of all sound documents; copies count
    once.  ``limits`` maps each length class with enough documents to its limit, and -1 to
    that of all lengths.
    """
    low, high = (F.get("quartiles", F.lit(i)) for i in (0, 1))
    # Rounded, so that the exact quartiles need no more than a thousand counts.
    return sound.select("lang", "n_words", "word_distance").distinct() \
        .select("lang", F.explode(F.array(_length_class(), F.lit(-1))).alias("length_class"),
                F.round("word_distance", 3).alias("distance")) \
        .groupBy("lang", "length_class").agg(
            F.percentile("distance", [0.25, 0.75]).alias("quartiles"),
            F.count(F.lit(1)).alias("documents")) \
        .where(F.col("documents") >= REFERENCE_DOCUMENTS) \
        .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct(
            "length_class", F.greatest(high + word_ranges * (high - low),
                                       F.lit(LEAST_WORD_LIMIT))))).alias("limits"))


def judge(docs: DataFrame, most_character_distance: float = MOST_CHARACTER_DISTANCE,
          word_ranges: float = WORD_RANGES) -> DataFrame:
    """The counts, distances and verdict of every document.

    ``docs`` needs doc_id, text and lang; other columns are ignored.  Returns doc_id,
    row_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (too short, or over half of the words in repeated three-word windows),
    character_distance, word_distance (NULL where not compared) and kept.  NULL and
    empty texts have no words and fail; a NULL language is a language like any other;
    repeated rows are judged alike.
    """
    counted = counts(docs).select(
        "doc_id", "row_key", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", shares("characters").alias("characters"),
        shares("word_counts").alias("word_shares"),
        ((F.col("n_words") < FEWEST_WORDS)
         | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .alias("base_failed")).checkpoint()
    known = references(counted).withColumnRenamed("lang", "language")
    compared = F.col("n_words") >= COMPARED_FROM_WORDS
    measured = counted.join(known, F.col("lang").eqNullSafe(F.col("language")), "left") \
        .withColumn("character_distance", F.when(
            compared, jensen_shannon(F.col("characters"), F.col("language_characters")))) \
        .withColumn("word_distance", F.when(
            compared, jensen_shannon(F.col("word_shares"), F.col("language_words")))) \
        .withColumn("unlike", F.coalesce(
            F.col("character_distance") > most_character_distance, F.lit(False))) \
        .drop("characters", "word_shares", *known.columns).checkpoint()
    limits = word_limits(measured.where(
        ~F.col("base_failed") & ~F.col("unlike") & F.col("word_distance").isNotNull()), word_ranges)
    limit = F.coalesce(F.col("limits")[_length_class()], F.col("limits")[-1])
    return measured.join(limits.withColumnRenamed("lang", "language"),
                         F.col("lang").eqNullSafe(F.col("language")), "left").select(
        "doc_id", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "character_distance", "word_distance",
        (~F.col("base_failed") & ~F.col("unlike")
         & ~F.coalesce(F.col("word_distance") > limit, F.lit(False))).alias("kept"))
