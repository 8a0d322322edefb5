"""Quality rules: repetition, and distance from what texts of the language usually look like.

A text far from its language's usual mix of character classes, or of common words, is rarely prose.
Both are histograms, compared with the average over all documents of the language by the
Jensen-Shannon distance, which runs from 0 (alike) to 1 (nothing in common). Short texts have
ragged histograms and are spared that rule. All of it is DataFrame functions; the documents are
read in place and only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import new_path

MIN_WORDS = 10
# Share of a text's words that may lie in windows of so many words that the text repeats.
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
# Texts of fewer words are not compared with their language.
MIN_COMPARED_WORDS = 50
MAX_CLASS_DISTANCE = 0.25
# Highest word distance of a text with more common words than usual: one of them is then far too frequent.
MAX_WORD_DISTANCE = 0.45
# A text without a common word has a distance that depends on the language. Long texts may reach this share
# of it; short ones are more ragged and may reach more, by this slack over the root of the common words expected.
WORD_DISTANCE_SHARE = 0.5
WORD_DISTANCE_SLACK = 2.0
# Where fewer common words are expected, as in scripts without spaces, their absence says nothing.
MIN_EXPECTED_WORDS = 10
# Common words compared per language, and entries of the sketch that finds them.
COMMON_WORDS = 20
SKETCH_ENTRIES = 10_000
# So many of the most frequent languages have references of their own, if they have enough documents.
MAX_LANGUAGES = 1_000
MIN_LANGUAGE_DOCUMENTS = 20
# Stands for all other languages together, and for documents without one.
_MIXED = ""

_SPACE = r"[\x20\x09-\x0D]+"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = "#*$%&|<>"
# Counted apart from symbols and white space; all characters in none of these classes are one more.
_CLASSES = ("A-Z", "0-9", ".,;:!?'\"()-")
_CLASS_COUNT = len(_CLASSES) + 3


def _count_of(text: Column, characters: str) -> Column:
    """Column: how many characters of a text are in a class, written as in a regular expression."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def _texts(docs: DataFrame, carried: Sequence[str] = ("*",)) -> DataFrame:
    """The carried columns of each row as ``doc``, where none can clash, with its text and language."""
    return docs.select(
        F.struct(*carried).alias("doc"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang")
    )


def _measured(texts: DataFrame, common: DataFrame) -> DataFrame:
    """``texts`` (doc, text, lang) as counts and histograms, without the texts.

    Words in repeated windows are found by sorting the hashes of all windows together with their
    places; equal ones then stand side by side. Only texts that have any are sorted. ``classes`` has
    the share of each character class, ``shares`` that of each common word and of all other words;
    ``shares`` is null where no text of the language has a word.
    """
    text, no_numbers = F.col("text"), F.array().cast("array<int>")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    starts = F.when(F.size("words") >= REPEAT_WINDOW, F.sequence(F.lit(1), F.size("words") - REPEAT_WINDOW + 1))
    placed = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(entry: Column, i: Column) -> Column:
        before, after = F.get("placed", i - 1), F.get("placed", i + 1)
        return F.coalesce(before["h"] == entry["h"], F.lit(False)) | F.coalesce(after["h"] == entry["h"], F.lit(False))

    places = F.transform(F.filter("placed", repeated), lambda entry: F.sequence(entry["i"], entry["i"] + REPEAT_WINDOW - 1))
    characters, words = F.greatest("n_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    classes = [F.col("n_chars") - F.col("word_chars"), F.col("n_symbols"), *(F.col(f"class_{i}") for i in range(len(_CLASSES)))]
    classes.append(F.col("n_chars") - sum(classes[1:], classes[0]))
    # numbers of common words: taking one number out shortens the list by its count
    numbers = F.sequence(F.lit(1).cast("long"), F.size("common").cast("long"))
    counts = F.transform(numbers, lambda i: F.size("known") - F.size(F.array_remove("known", i)))
    common_hashes = F.transform("common", lambda w: F.xxhash64(w))
    return (
        texts.join(F.broadcast(common), "lang", "left")
        .withColumns({"words": _words(text), "lines": lines, "common_hashes": common_hashes})
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "n_chars": F.length("text"),
                "word_chars": F.length(F.regexp_replace("text", _SPACE, "")).cast("long"),
                "n_symbols": _count_of(text, _SYMBOLS).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "hashes": F.transform(F.coalesce(starts, no_numbers), lambda i: F.xxhash64(F.slice("words", i, REPEAT_WINDOW))),
                "known": F.array_remove(F.transform("words", lambda w: F.array_position("common_hashes", F.xxhash64(w))), F.lit(0).cast("long")),
                **{f"class_{i}": _count_of(text, c) for i, c in enumerate(_CLASSES)},
            }
        )
        .drop("text", "words", "lines")
        .withColumn("placed", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), placed))
        .withColumn("counts", F.concat(counts, F.array((F.col("n_words") - F.size("known")).cast("int"))))
        .withColumn("repeats", F.when(F.col("placed").isNotNull(), F.size(F.array_distinct(F.flatten(places)))))
        .select(
            "doc",
            "lang",
            *("n_words", "word_chars", "n_symbols", "n_dup_lines"),
            F.coalesce("repeats", F.lit(0)).cast("long").alias("n_repeat_words"),
            F.array(*(c / characters for c in classes)).alias("classes"),
            F.transform("counts", lambda n: n / words).alias("shares"),
        )
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Column: the Jensen-Shannon distance of two histograms that each add up to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _with_reference(texts: DataFrame) -> DataFrame:
    """``texts`` with the language whose reference they are compared with, which may be the mixed one."""
    counts = texts.filter(F.col("lang") != _MIXED).groupBy("lang").agg(F.count("*").alias("n"))
    frequent = counts.filter(F.col("n") >= MIN_LANGUAGE_DOCUMENTS).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES)
    own = [r["lang"] for r in frequent.collect()]
    return texts.withColumn("lang", F.when(F.col("lang").isin(own), F.col("lang")).otherwise(_MIXED))


def common_words(texts: DataFrame) -> DataFrame:
    """``lang, common``: the most frequent words of each ``lang`` of ``texts``.

    They come from a mergeable sketch over every word of every text.
    """
    words = texts.select("lang", F.explode(_words(F.col("text"))).alias("word"))
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {SKETCH_ENTRIES})").alias("top"))
    rows = [(r["lang"], sorted(w["item"] for w in r["top"])) for r in top.collect()]
    return texts.sparkSession.createDataFrame(rows, "lang string, common array<string>")


def _usual(measured: DataFrame) -> DataFrame:
    """``lang, usual_classes, usual_shares``: average histograms of the texts long enough to compare.

    ``distance_without_common`` is the word distance of a text that has none of the common words. Texts
    of the mixed languages are compared with the characters of all texts, since few or odd ones would
    make a poor average.
    """
    compared = measured.filter(F.col("shares").isNotNull() & (F.col("n_words") >= MIN_COMPARED_WORDS))

    def average(name: str, size: int) -> Column:
        return F.filter(F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(size))), lambda x: x.isNotNull())

    usual = compared.groupBy("lang").agg(
        average("classes", _CLASS_COUNT).alias("usual_classes"), average("shares", COMMON_WORDS + 1).alias("usual_shares")
    )
    without_common = F.transform("usual_shares", lambda share, i: F.when(i == F.size("usual_shares") - 1, 1.0).otherwise(0.0))
    overall = compared.agg(average("classes", _CLASS_COUNT).alias("overall_classes"))
    return (
        usual.crossJoin(F.broadcast(overall))
        .withColumn("usual_classes", F.when(F.col("lang") == _MIXED, F.col("overall_classes")).otherwise(F.col("usual_classes")))
        .withColumn("distance_without_common", jensen_shannon(without_common, F.col("usual_shares")))
        .drop("overall_classes")
    )


def _unusual_words() -> Column:
    """Column: whether a text has far too much of a common word, or too few common words for its language.

    Texts of the mixed languages may be in any, so no common word has to be in them.
    """
    others, usual_others = F.element_at("shares", -1), F.element_at("usual_shares", -1)
    too_frequent = (F.col("word_distance") > MAX_WORD_DISTANCE) & (others < usual_others)
    expected = F.col("n_words") * (1 - usual_others)
    part = F.least(F.lit(1.0), WORD_DISTANCE_SHARE + WORD_DISTANCE_SLACK / F.sqrt(expected))
    too_few = (F.col("lang") != _MIXED) & (expected >= MIN_EXPECTED_WORDS) & (F.col("word_distance") >= part * F.col("distance_without_common"))
    return too_frequent | too_few


def _judged(measured: DataFrame, usual: DataFrame) -> DataFrame:
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    compared = F.col("n_words") >= MIN_COMPARED_WORDS
    unusual = (F.col("class_distance") > MAX_CLASS_DISTANCE) | _unusual_words()
    return (
        measured.join(F.broadcast(usual), "lang", "left")
        .withColumns(
            {
                "base_failed": base_failed,
                "class_distance": F.when(compared, jensen_shannon(F.col("classes"), F.col("usual_classes"))),
                "word_distance": F.when(compared, jensen_shannon(F.col("shares"), F.col("usual_shares"))),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False)))
        .select("doc", *_COUNTS, "base_failed", "kept", "class_distance", "word_distance")
    )


def quality_verdicts(spark: SparkSession, docs: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The ``carried`` columns of each row as the struct ``doc``, with its counts, verdict and distances.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    class_distance, word_distance``. A null text has no words and fails. The distances are null for
    texts under ``MIN_COMPARED_WORDS`` words, which only the base rules judge. The measured rows are
    written once, since the references come from all of them.
    """
    path = new_path(spark, "measured-texts")
    texts = _with_reference(_texts(docs, carried))
    _measured(texts, common_words(texts)).write.parquet(path)
    measured = spark.read.parquet(path)
    return _judged(measured, _usual(measured))


def keep_usual(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, unchanged, judged against ``docs`` themselves."""
    return quality_verdicts(spark, docs, ["*"]).filter("kept").select("doc.*")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    verdicts = quality_verdicts(spark, docs, ["doc_id"])
    return verdicts.select("doc.doc_id", *_COUNTS, "base_failed", "kept", "class_distance", "word_distance")
