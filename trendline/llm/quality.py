"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs fit one kind of text and reject another. Here word lengths, symbols
and repeated lines get upper fences from the quantiles of comparable documents:
those of the same language and source, or of the language, or of the whole corpus when
the narrower group is small. Quantiles come from mergeable sketches, so each
task sends one small sketch per group and a source that holds a third of all
documents costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.text import WHITE_SPACE, text_or_empty, window_hashes, words
from trendline.sources.tables import cut_lineage, table_path

SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Each rate and the smallest distance of its fence from the median. A group of
#: nearly uniform documents would otherwise reject every small departure.
#: Repeated runs have a fixed limit for all texts (``MAX_REPEAT_PERCENT``) and no fence.
RATES = {"word_length": 3.0, "symbol_rate": 0.1, "dup_line_rate": 0.35}
#: The fence lies this many times the spread from 10th percentile to median above the median. The
#: lower half sets it, so junk raises no fence while it is less than half of a group.
FENCE = 4.0
#: Groups with fewer documents use the thresholds of the next wider group.
MIN_GROUP = 100


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts behind the rules to ``docs``, row by row and without a shuffle.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines`` and ``n_repeat_words`` (words inside an eight-word run that
    occurs twice or more in the text). NULL and blank texts have no words, and
    a blank line is never a repeated line.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    keep = [c for c in docs.columns if c not in added]
    blank = F.lit(WHITE_SPACE)
    step = docs.select(*keep, text_or_empty(text).alias("_text"))
    step = step.select(
        *keep, "_text", words(F.col("_text")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, blank) != "").alias("_lines"))
    step = step.withColumn("_runs", window_hashes(F.col("_words"), REPEAT_WORDS))
    step = step.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "_runs")
    # Only texts that repeat a run pay for locating it.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    located = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.select(*keep, *added[:-1], F.when(repeats, located).alias("_located"))
    located = F.col("_located")

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    repeated = F.transform(located, lambda run, k: F.when(
        same(run, F.get(located, k - 1)) | same(run, F.get(located, k + 1)), run["i"]))
    step = step.select(*keep, *added[:-1],
                       F.sort_array(F.filter(repeated, lambda i: i.isNotNull())).alias("_starts"))
    starts = F.col("_starts")
    covered = F.aggregate(
        F.transform(starts, lambda start, k: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get(starts, k + 1) - start, F.lit(REPEAT_WORDS)))),
        F.lit(0), lambda total, n: total + n)
    return step.select(*keep, *added[:-1], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def with_rates(measured: DataFrame) -> DataFrame:
    """Add the rates; all are 0 for a text without words."""
    def rate(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")

    return measured.withColumns({
        "word_length": rate("word_chars", "n_words"), "symbol_rate": rate("n_symbols", "n_words"),
        "dup_line_rate": rate("n_dup_lines", "n_lines"), "repeat_rate": rate("n_repeat_words", "n_words")})


def base_failed() -> Column:
    """The two rules that hold for every text: too short, or mostly repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def thresholds(rated: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Upper fences per (``lang``, ``source``), from the narrowest group that is large enough.

    Documents that fail the base rules don't shape the fences. A group without
    any such document gets those of its language or of the corpus, and NULL
    fences, which reject nothing, when the corpus has none either.
    """
    sound = F.when(~base_failed(), F.lit(1))
    sketches = [F.percentile_approx(F.when(sound == 1, F.col(r)), [0.5, 0.1], 1000).alias(r) for r in RATES]
    by_group = rated.groupBy("lang", "source").agg(F.count(sound).alias("n"), *sketches)
    by_lang = rated.groupBy("lang").agg(F.count(sound).alias("n"), *sketches)
    whole = rated.agg(*sketches)

    def fences(group: DataFrame, prefix: str, keys: list[str], least: int) -> DataFrame:
        usable = F.lit(True) if not keys else F.col("n") >= least
        return group.select(
            *[F.col(k).alias(f"{prefix}_{k}") for k in keys],
            *[F.when(usable, F.col(r)[0] + F.greatest(FENCE * (F.col(r)[0] - F.col(r)[1]), F.lit(slack)))
              .alias(f"{prefix}_{r}") for r, slack in RATES.items()])

    found = fences(by_group, "own", ["lang", "source"], min_group).crossJoin(fences(whole, "all", [], 0))
    found = found.join(fences(by_lang, "lang", ["lang"], min_group), F.col("own_lang").eqNullSafe(F.col("lang_lang")))
    return found.select(
        F.col("own_lang").alias("fence_lang"), F.col("own_source").alias("fence_source"),
        *[F.coalesce(f"own_{r}", f"lang_{r}", f"all_{r}").alias(f"max_{r}") for r in RATES])


def judge(docs: DataFrame, text: str = "text", min_group: int = MIN_GROUP) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns the columns of ``docs`` except the text, with the measures, the
    rates, ``base_failed`` and ``kept``. Columns of ``docs`` that carry one of
    these names are replaced. NULL languages and sources form groups of their
    own. ``docs`` needs ``lang`` and ``source``.
    """
    slim = with_measures(docs, text).drop(text)
    rated = with_rates(cut_lineage(slim))  # the texts are read once
    limits = thresholds(rated, min_group)
    joined = rated.join(limits, F.col("lang").eqNullSafe(F.col("fence_lang"))
                        & F.col("source").eqNullSafe(F.col("fence_source")), "left")
    outlier = reduce(lambda a, b: a | b, [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in RATES])
    return (joined.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~outlier})
            .drop("fence_lang", "fence_source", *[f"max_{r}" for r in RATES]))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang", "source")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lang", "source")
