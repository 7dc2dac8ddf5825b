"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected.

Each rule rejects documents in which a share is too high: symbols per word,
repeated lines, repeated three-word windows.  Cutoffs come from labelled good
documents, separately for every language.  From the loosest cutoff on, each is
tested for whether it rejects at most a given share of good documents, with the
exact binomial distribution, until the first one fails.  Because testing stops
there, the cutoffs of a rule need no correction among themselves; rules and
languages are corrected for by dividing the error level (Bonferroni).  Of the
cutoffs that passed, the one is used that rejects the most bad documents beyond
the good ones it costs.  A language with too few labels for any cutoff to pass keeps all.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blogmart.llm.tables import read_table, stored

RULES = ("symbols", "repeated_lines", "repeated_words")
STEPS = 100


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, length: int = 3) -> Column:
    """How many words lie in a window of ``length`` words that occurs at least twice.

    Windows are compared by a 64-bit hash.  Texts without a repeated window are
    recognised by one pass; otherwise windows are sorted to find equal neighbours,
    so the time stays near-linear in the number of words.
    """
    def covered(places: Column) -> Column:
        ahead = F.concat(F.slice(places, 2, F.greatest(F.size(places), F.lit(1))),
                         F.array(F.lit(2**31 - 1)))
        gaps = F.zip_with(places, ahead, lambda place, after: F.least(after - place, F.lit(length)))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return let(placed, lambda ordered: F.array_sort(F.transform(F.filter(
            ordered, lambda window, i: (window["key"] == F.get(ordered, i + 1)["key"])
            | (window["key"] == F.get(ordered, i - 1)["key"])), lambda window: window["at"])))

    def of(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - length),
                              lambda i: F.xxhash64(*[F.get(hashes, i + shift) for shift in range(length)]))
        return F.when(F.size(hashes) < length, F.lit(0).cast("bigint")).otherwise(let(
            windows, lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("bigint"))
            .otherwise(let(repeated(keys), covered))))
    return let(F.transform(words, lambda word: F.xxhash64(word)), of)


def text_measures(docs: DataFrame, *keys: str) -> DataFrame:
    """The columns ``keys`` and, per document, counts over its whole text.

    ``n_words`` at ASCII white space; ``word_chars`` in them; ``n_symbols`` of
    ``#*$%&|<>``; ``n_lines`` with a word and ``n_dup_lines`` of these equal to an
    earlier line; ``n_repeat_words`` in repeated three-word windows.  A null text
    counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    measures = let(words, lambda found: F.struct(
        F.size(found).cast("bigint").alias("n_words"),
        F.aggregate(found, F.lit(0).cast("bigint"), lambda total, word: total + F.length(word)).alias("word_chars"),
        repeated_window_words(found).alias("n_repeat_words")))
    distinct = let(lines, lambda found: F.struct(
        F.size(found).cast("bigint").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines")))
    symbols = (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint")
    return docs.select(*keys, measures.alias("of_words"), distinct.alias("of_lines"), symbols.alias("n_symbols")) \
        .select(*keys, "of_words.*", "of_lines.*", "n_symbols")


def _levels() -> Column:
    """Per rule, how far a document goes: its share in hundredths, rounded up, at most 100."""
    def level(part: str, whole: str) -> Column:
        return F.least(F.ceil(STEPS * F.col(part) / F.greatest(F.col(whole), F.lit(1))), F.lit(STEPS)).cast("int")
    return F.array(*[F.struct(F.lit(rule).alias("rule"), value.alias("level")) for rule, value in zip(
        RULES, (level("n_symbols", "n_words"), level("n_dup_lines", "n_lines"),
                level("n_repeat_words", "n_words")))])


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """The probability of at most ``successes`` in ``trials``, summed in logarithms."""
    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log((trials - k + 1) / k) + F.log(F.lit(chance / (1 - chance)))
        return F.struct(log.alias("log"), (state["total"] + F.exp(log)).alias("total"))
    none = trials * F.log(F.lit(1 - chance))
    start = F.struct(none.alias("log"), F.exp(none).alias("total"))
    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("bigint"), successes)).otherwise(
        F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda state: state["total"])


def controlled_cutoffs(labelled: DataFrame, risk: float = 0.03, error: float = 0.05) -> DataFrame:
    """(stratum, rule, cutoff): reject documents whose level is above the cutoff.

    ``labelled`` has one row per labelled document: ``stratum``, ``levels`` and
    ``good``.  With probability ``1 - error``, in every stratum all rules together
    reject at most the share ``risk`` of good documents.
    """
    good = F.col("good").cast("bigint")
    counts = labelled.select("stratum", F.explode("levels").alias("found"), good.alias("good")) \
        .groupBy("stratum", "found.rule", "found.level") \
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    totals = labelled.groupBy("stratum").agg(F.sum(good).alias("trials"))
    tests = F.count("*").over(Window.partitionBy()) * len(RULES)
    grid = totals.withColumn("tests", tests).select(
        "*", F.explode(F.array(*map(F.lit, RULES))).alias("rule")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(STEPS))).alias("level"))
    loosest_first = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    above = loosest_first.rowsBetween(Window.unboundedPreceding, -1)
    share = risk / len(RULES)
    passes = F.when(F.col("good_above") >= share * F.col("trials"), False).otherwise(
        binomial_tail(F.col("good_above"), F.col("trials"), share) <= error / F.col("tests"))
    gain = F.struct(F.col("bad_above") - F.col("good_above"), "level")
    return grid.join(counts, (grid["stratum"].eqNullSafe(counts["stratum"]))
                     & (grid["rule"] == counts["rule"]) & (grid["level"] == counts["level"]), "left") \
        .select(grid["stratum"], grid["rule"], grid["level"], "trials", "tests", "good", "bad") \
        .withColumn("good_above", F.coalesce(F.sum("good").over(above), F.lit(0))) \
        .withColumn("bad_above", F.coalesce(F.sum("bad").over(above), F.lit(0))) \
        .withColumn("passes", passes).withColumn("all_pass", F.min("passes").over(loosest_first)) \
        .where("all_pass").groupBy("stratum", "rule").agg(F.max_by("level", gain).alias("cutoff"))


def rule_verdicts(docs: DataFrame, labels: DataFrame, risk: float = 0.03, error: float = 0.05) -> DataFrame:
    """Per document: its measures, ``base_failed``, the rules that reject it, and ``kept``.

    ``base_failed`` marks texts of under 50 words or with more than half of the words
    in repeated windows; null and empty texts fail it.  The other rules' cutoffs are
    learnt per language (a null language is one of its own) from labelled documents
    that pass the base rules.  Conflicting or null labels are ignored; a repeated
    document counts with each of its rows.
    """
    measured = stored(text_measures(docs, "doc_id", "lang"), "text-measures") \
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))) \
        .withColumn("levels", _levels()).withColumnRenamed("lang", "stratum")
    known = labels.where("quality in (0, 1)").groupBy("doc_id") \
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high") \
        .select("doc_id", (F.col("low") == 1).alias("good"))
    labelled = measured.where("not base_failed").join(known, "doc_id").select("stratum", "levels", "good")
    cutoffs = controlled_cutoffs(labelled, risk, error) \
        .groupBy(F.col("stratum").alias("of")) \
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rejecting = F.transform(F.filter("levels", lambda x: F.coalesce(
        x["level"] > F.col("cutoffs")[x["rule"]], F.lit(False))), lambda x: x["rule"])
    return measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left") \
        .withColumn("rejected_by", rejecting) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return rule_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rejected_by")
