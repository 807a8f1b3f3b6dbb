"""Quality rules whose limits follow the documents of each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.columns import lines_of, tail, words_of
from rollcall.session import checkpointed

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Measures, and how far beyond the quartiles a value must lie at least to count as unusual. Those of
#: repeated text are well below MAX_REPEATED_PERCENT, beyond which no document is left to compare.
MEASURES = {"symbol_share": 0.05, "dup_line_share": 0.1, "repeat_share": 0.05, "mean_word": 3.0}
SPREADS = 4.0
MIN_GROUP = 100


def _windows(words: Column) -> Column:
    """A 64-bit code for each run of five words."""
    codes = F.transform(words, lambda w: F.xxhash64(w))

    def joined(a: Column, b: Column) -> Column:  # null where one of them lies beyond the end
        return F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(a, b))

    pairs = F.zip_with(codes, tail(codes, 2), joined)
    fours = F.zip_with(pairs, tail(pairs, 3), joined)
    return F.filter(F.zip_with(fours, tail(codes, 5), joined), lambda w: w.isNotNull())


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts: n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space. ``word_chars`` are their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines with
    a word, ``n_dup_lines`` those that equal an earlier line, and ``n_repeat_words`` the words in
    runs of five words that occur twice or more. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    out = docs.withColumns({"_words": words_of(text), "_lines": lines_of(text)})
    out = out.withColumn("_windows", _windows(F.col("_words")))
    # Most texts repeat no window, which a count of different codes shows; the
    # others sort the codes with their places to find the twins.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    out = out.withColumn("_placed", F.when(repeats, F.sort_array(placed)))
    twins = F.zip_with("_placed", tail(F.col("_placed"), 2),
                       lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    places = F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull())))
    out = out.withColumn("_places", F.sort_array(places))
    covered = F.zip_with("_places", tail(F.col("_places"), 2),
                         lambda a, b: F.least(F.lit(5), F.coalesce(b - a, F.lit(5))))
    return out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda n, x: n + x), F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_placed", "_places")


def judged(docs: DataFrame) -> DataFrame:
    """Counts of ``docs`` (doc_id, text, lang, source) and whether each document is ``kept``.

    ``base_failed`` marks texts of fewer than 10 words and those with over 20 %
    repeated words; they are not kept. The others are held against the documents
    of their own language and source: quantile sketches give the quartiles of
    the shares of symbols, repeated lines and repeated words and of the mean
    word length. A document goes if one value lies beyond the upper quartile by
    more than four times the distance of the quartiles, and by more than the
    least distance in ``MEASURES``.

    A sketch takes a few KB for any number of rows, and sketches of parts merge:
    each task sends one per group, and the sketches of a language's sources
    merge into one for the language, which gives the limits for sources with
    fewer than 100 documents in it. Null ``lang`` and ``source`` are groups like
    others. Returns one row per row of ``docs``, without its text.
    """
    n = F.greatest("n_words", F.lit(1)).cast("double")
    counted = checkpointed(measured(docs.select("doc_id", "text", "lang", "source")).drop("text").withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT),
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)).cast("double"),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)).cast("double"),
        "repeat_share": F.col("n_repeat_words") / n,
        "mean_word": F.col("word_chars") / n,
    }))
    by_source = checkpointed(counted.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)))
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES))

    def limit(measure: str, least: float) -> Column:
        sketch = F.when(F.col("n") < MIN_GROUP, F.col(f"{measure}_all")).otherwise(F.col(measure))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest((high - low) * SPREADS, F.lit(least))

    limits = by_source.join(by_lang.withColumnRenamed("lang", "_all"), F.col("lang").eqNullSafe(F.col("_all"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *(limit(m, least).alias(f"max_{m}") for m, least in MEASURES.items()))
    unusual = F.lit(False)
    for m in MEASURES:
        unusual = unusual | (F.col(m) > F.col(f"max_{m}"))
    return (counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
                         "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False))).drop("_lang", "_source"))
