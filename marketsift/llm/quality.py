"""Quality rules with adaptive thresholds per language and source. No Python runs on the executors.

A single pass computes metrics for every text. Mergeable quantile sketches then estimate each signal's quartiles
per language and source. Outlier bounds (fences) are set around the median and joined back to the metrics to
evaluate each document. Unlike a fixed percentile cutoff, these bounds reject nothing in a group with no outliers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    grouping_id,
    least,
    length,
    lit,
    octet_length,
    percentile_approx,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from marketsift.functions import let
from marketsift.llm.frames import (
    WORD_PATTERN,
    restore,
    isolate_input_columns,
    spread,
    text_or_empty,
    words,
)
from marketsift.operators.merging import lookup_join
from marketsift.workspace import stage_as_table, task_count

REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_KEY_COLUMNS = ("doc_id", "lang", "source")

# grouping_id() values for the (lang, source) and (lang) grouping sets.
_SOURCE, _LANGUAGE = 0, 1


class Signal(NamedTuple):
    """A ratio of two metrics, with flags for which sides of the group median are checked for outliers.

    The numerator, ``part``, grows in bursts: one benign event, such as an uppercase heading or a long URL, adds
    about ``burst`` to it. This gives an estimate of the random noise in a document's value, which is the only
    usable measure of spread in a group where most values are equal.
    """

    part: str
    whole: str
    burst: int
    low: bool = False
    high: bool = True


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 8, low=True),
    "symbols": Signal("n_symbols", "n_words", 8),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 1),
    "repeated_words": Signal("n_repeat_words", "n_words", 3 * REPEAT_WINDOW),
    "echoes": Signal("n_echoes", "n_words", 8),
    "capitals": Signal("n_capitals", "word_chars", 64),
    "non_letters": Signal("n_non_letters", "word_chars", 96),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration of the quality checks a document must pass.

    A document with fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its words in repeated
    n-grams, is marked ``base_failed`` and excluded from threshold estimation. For all other documents, every
    signal must be within ``spreads`` times the group's spread of the group median.
    """

    signals: Mapping[str, Signal] = field(default_factory=SIGNALS.copy)
    spreads: float = 4.0
    min_words: int = 20
    max_repeat_percent: int = 30
    sketch_accuracy: int = 1000


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by duplicate n-grams. N-grams are sorted only for texts with a duplicate hash."""
    starts = sequence(lit(0), size(all_words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(all_words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == get(sorted_ngrams, i - 1)["words"]) | (
                ngram["words"] == get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = transform(
            duplicate_starts, lambda start, i: get(duplicate_starts, i + 1) - start
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(get_ngram(start).alias("words"), start.alias("start")),
    )
    return (
        when(size(all_words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(all_words) - REPEAT_WINDOW, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _word_measures(all_words: Column) -> Column:
    return struct(
        size(all_words).alias("n_words"),
        length(concat_ws("", all_words)).alias("word_chars"),
        _count_repeated_words(all_words).alias("n_repeat_words"),
        size(F.filter(all_words, lambda word, i: word == get(all_words, i - 1))).alias(
            "n_echoes"
        ),
    )


def _line_measures(lines: Column) -> Column:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return struct(size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))


def _character_measures(unusual: Column) -> Column:
    patterns = {
        "n_symbols": "[#*$%&|<>]",
        "n_capitals": r"\p{Lu}",
        "n_non_letters": r"[^\p{L}\p{M}]",
    }
    return struct(
        *(
            regexp_count(unusual, lit(pattern)).alias(name)
            for name, pattern in patterns.items()
        )
    )


def measure(
    docs: DataFrame, rules: QualityRules = QualityRules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``keep`` columns, ``key`` (id, language, source), signal counts and ``base_failed`` flag."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = docs.select(
        *keep,
        struct(*_KEY_COLUMNS).alias("key"),
        let(words(text), _word_measures).alias("words"),
        let(lines, _line_measures).alias("lines"),
        let(
            regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""), _character_measures
        ).alias("characters"),
    ).select(*keep, "key", "words.*", "lines.*", "characters.*")
    counts = metrics.withColumns(
        {name: col(name).cast("long") for name in metrics.drop(*keep, "key").columns}
    )
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return counts.withColumn("base_failed", is_short | is_repetitive)


def _signal_ratio(signal: Signal) -> Column:
    return col(signal.part) / greatest(col(signal.whole), lit(1))


def _outlier_bounds(signal: Signal, rules: QualityRules) -> Column:
    quartiles = percentile_approx(
        _signal_ratio(signal), [0.25, 0.5, 0.75], rules.sketch_accuracy
    )
    q1, median, q3 = (quartiles[i] for i in range(3))
    noise = sqrt(signal.burst * (col(signal.part) + signal.burst)) / greatest(
        col(signal.whole), lit(1)
    )
    # Outliers inflate only their own side of the median, so the narrower side is robust up to 50% contamination.
    observed_spread = 2 * least(median - q1, q3 - median)
    scale = greatest(
        observed_spread, percentile_approx(noise, 0.5, rules.sketch_accuracy)
    )
    margin = rules.spreads * scale * (1 + 1 / count("*"))
    low = median - margin if signal.low else lit(float("-inf"))
    high = median + margin if signal.high else lit(float("inf"))
    return struct(low.alias("low"), high.alias("high"))


def _blend_threshold(name: str, side: str) -> Column:
    source_bound, lang_bound = (
        col(column)[name][side] for column in ("fences", "language_fences")
    )
    return (
        when(source_bound == lang_bound, source_bound)
        .otherwise(source_bound + (lang_bound - source_bound) / col("size"))
        .alias(side)
    )


def adaptive_thresholds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``(lang, source, fences)`` from ``measure`` output, with each signal's ``low`` and ``high`` bounds.

    Quantile sketches estimate each group's median and spread. The spread is the larger of the quartile-based
    estimate and the median per-document noise. The same rule applies at every group size: for n documents, the
    bounds widen by 1/n and move 1/n of the way toward the language-level bounds, so a source with a single
    document uses its language's bounds. Languages never affect each other's bounds.
    """
    bounds = struct(
        *(
            _outlier_bounds(signal, rules).alias(name)
            for name, signal in rules.signals.items()
        )
    )
    eligible = metrics.filter(~col("base_failed")).select("*", "key.lang", "key.source")
    groups = eligible.groupingSets([["lang", "source"], ["lang"]], "lang", "source")
    aggregated = groups.agg(
        grouping_id().alias("level"), count("*").alias("size"), bounds.alias("fences")
    )
    group_bounds = stage_as_table(aggregated).rows
    level = col("level")
    lang_key = struct("lang").alias("language")
    lang_bounds = group_bounds.filter(level == _LANGUAGE).select(
        lang_key, col("fences").alias("language_fences")
    )
    source_bounds = group_bounds.filter(level == _SOURCE).select("*", lang_key)
    blended = [
        struct(_blend_threshold(name, "low"), _blend_threshold(name, "high")).alias(
            name
        )
        for name in rules.signals
    ]
    return source_bounds.join(lang_bounds, "language").select(
        "lang", "source", struct(*blended).alias("fences")
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, keep: Sequence[str] = ()
) -> DataFrame:
    metrics = stage_as_table(measure(docs, rules, keep))
    # Every task produces one sketch per group, so size partitions by row count rather than by the stored text.
    n_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, task_count(metrics.size, 1)
    )
    bounds = adaptive_thresholds(metrics.rows.coalesce(n_partitions), rules)
    thresholds = stage_as_table(
        bounds.select(struct("lang", "source").alias("peers"), "fences"),
        size=coalesce(F.sum(octet_length(to_json(struct("peers", "fences")))), lit(0)),
    )
    keyed_metrics = metrics.rows.select(
        "*", struct("key.lang", "key.source").alias("peers")
    )
    with_bounds = lookup_join(
        keyed_metrics, thresholds.rows, "peers", "left", thresholds.figures["size"]
    )
    in_bounds = {
        name: _signal_ratio(signal).between(
            col("fences")[name]["low"], col("fences")[name]["high"]
        )
        for name, signal in rules.signals.items()
    }
    failed_signals = array_compact(
        array(*(when(~passes, name) for name, passes in in_bounds.items()))
    )
    return with_bounds.withColumns(
        {
            "kept": reduce(and_, in_bounds.values(), ~col("base_failed")),
            "outside": failed_signals,
        }
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and outlier signals (``outside``).

    Null or empty text has no words and is marked ``base_failed``; long text is not truncated. A null
    language or source forms its own group, and a null ``doc_id`` is preserved. Bounds are inclusive.
    Duplicate rows each count toward the thresholds and get the same result. Other columns are ignored.
    Empty input returns no rows.
    """
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outside"
    )


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, including duplicates, with all columns unchanged.

    Rows are staged with their metrics and only the bounds are joined to them, so no text is shuffled regardless
    of how many rows are rejected.
    """
    prepared = isolate_input_columns(
        docs, **{name: col(name) for name in (*_KEY_COLUMNS, "text")}
    )
    evaluated = _apply_quality_rules(
        prepared, rules, keep=prepared.drop(*_KEY_COLUMNS, "text").columns
    )
    return restore(evaluated.filter(col("kept")), docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it passes, and the signals on which it is an outlier."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return evaluate_quality(spread(docs)).withColumn(
        "outside", concat_ws(",", "outside")
    )
