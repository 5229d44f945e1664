"""Deduplicate runs of lines using winnowing (Schleimer et al., SIGMOD 2003).

A window is ``min_lines`` consecutive lines, or fewer if they total ``min_chars`` characters. The minimum
line hash in each window is its fingerprint, so two copies of a run are guaranteed to share the fingerprint of
every window in it. Positions are joined on fingerprint, and each match is extended in both directions to
the bounds of the windows that selected it. Identical extensions are the same run: the earliest is kept,
and the later ones, which overlap to cover the whole duplicated region, are deleted.

Headers, footers and licence lines are too short for such a window. Document frequency distinguishes them from
coincidental repeats: a prose line that occurs in a given fraction of the texts is a window by itself, and two
consecutive such lines also form one, which covers the blank lines between them. Braces and common statements
in source code are just as frequent, but removing them would break the code, so they never count as boilerplate.

Each position is compared only with the earliest occurrence of its run, never pairwise, so a line shared by
a third of the corpus costs no more per row than any other.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    inline,
    isnull,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketsift.functions import let
from marketsift.llm.frames import (
    WORD_PATTERN,
    document_key,
    restore,
    isolate_input_columns,
    spread,
    text_or_empty,
)
from marketsift.operators.merging import lookup_join
from marketsift.workspace import stage_as_table

MIN_LINES = 3
MIN_CHARS = 200
MIN_TEXTS = 3
MIN_SHARE = 1e-4

# Treat a line as code or formatting if it is indented, has no letters, or contains a call or code punctuation.
_CODE_LINE_PATTERN = r"\A\s|\A\P{L}*+\z|\w\(|[{};=<]"


def _line_context_windows(radius: int, char_limit: int = 0) -> Column:
    """For each line containing a word, build an array of such lines within ``radius`` of it, padded with nulls.

    ``is_phrase`` marks non-code lines shorter than ``char_limit`` characters.
    """

    def to_line_struct(line: Column, line_number: Column) -> Column:
        fields = (
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
        )
        is_phrase = (
            (length(line) < char_limit) & ~line.rlike(_CODE_LINE_PATTERN)
            if char_limit
            else lit(False)
        )
        return when(
            line.rlike(WORD_PATTERN), struct(*fields, is_phrase.alias("is_phrase"))
        )

    def build_contexts(lines: Column) -> Column:
        offsets = range(-radius, radius + 1)
        return transform(
            lines, lambda _, i: array(*(get(lines, i + offset) for offset in offsets))
        )

    return let(
        array_compact(transform(split(text_or_empty(), "\n"), to_line_struct)),
        build_contexts,
    )


def winnow(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return one row per line whose hash is the rightmost minimum of at least one window.

    Each row has the ``document``, the line's hash as ``fingerprint``, the ``hashes`` and ``numbers`` of the
    surrounding lines, and the ``windows`` that selected it, as ``first`` and ``last`` indices into those arrays.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    if min_lines == 1:
        # Every line is its own window, but two-line windows are still needed to cover blank lines within a run.
        min_lines, min_chars = 2, 0
    middle, context = min_lines - 1, col("near")
    line_hash = context[middle]["hash"]

    def build_window(first: int, last: int) -> Column:
        conditions = [context[i]["hash"] >= line_hash for i in range(first, middle + 1)]
        conditions += [
            context[i]["hash"] > line_hash for i in range(middle + 1, last + 1)
        ]
        if last - first + 1 < min_lines:
            conditions.append(
                sum(context[i]["chars"] for i in range(first, last + 1)) >= min_chars
            )
        return when(
            reduce(and_, conditions),
            struct(lit(first).alias("first"), lit(last).alias("last")),
        )

    windows = [
        build_window(first, last)
        for first in range(middle + 1)
        for last in range(middle, first + min_lines)
    ]
    keyed_df = docs.select(document_key().alias("document"), "text")
    lines = keyed_df.select(
        "document", explode_outer(_line_context_windows(middle)).alias("near")
    )
    return lines.filter(coalesce(*windows).isNotNull()).select(
        "document",
        line_hash.alias("fingerprint"),
        context["hash"].alias("hashes"),
        context["number"].alias("numbers"),
        array_compact(array(*windows)).alias("windows"),
    )


def _extend_matches(fingerprints: DataFrame) -> DataFrame:
    """Extend fingerprints that occur more than once, returning each ``run`` and its location as ``place``."""
    duplicate_keys = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    matches = lookup_join(fingerprints, duplicate_keys, "fingerprint", "semi")
    return matches.select("document", "hashes", "numbers", inline("windows")).select(
        F.slice("hashes", col("first") + 1, col("last") - col("first") + 1).alias(
            "run"
        ),
        struct(
            "document",
            col("numbers")[col("first")].alias("first_line"),
            col("numbers")[col("last")].alias("last_line"),
        ).alias("place"),
    )


def _find_boilerplate_runs(
    docs: DataFrame, min_chars: int, min_texts: int
) -> DataFrame:
    """Return ``(run, place)`` for runs of one or two phrases, each found in at least ``min_texts`` distinct texts."""
    line = col("near")[1]
    next_line = col("near")[2]
    short_lines = stage_as_table(
        docs.select(document_key().alias("document"), "text")
        .select(
            "document", explode_outer(_line_context_windows(1, min_chars)).alias("near")
        )
        .filter(line["is_phrase"])
        .select(
            "document",
            line["hash"].alias("hash"),
            line["number"].alias("number"),
            next_line["hash"].alias("next_hash"),
            next_line["number"].alias("next_number"),
        )
    ).rows
    doc_freqs = short_lines.groupBy("hash").agg(
        count_distinct("document.variant").alias("texts")
    )
    boilerplate = stage_as_table(
        doc_freqs.filter(col("texts") >= min_texts).select("hash"), size=32 * count("*")
    )
    matches = lookup_join(
        short_lines, boilerplate.rows, "hash", "semi", boilerplate.figures["size"]
    )
    pairs = lookup_join(
        matches,
        boilerplate.rows.toDF("next_hash"),
        "next_hash",
        "semi",
        boilerplate.figures["size"],
    )

    first_line = col("number").alias("first_line")
    one_line_runs = matches.select(
        array("hash").alias("run"),
        struct("document", first_line, col("number").alias("last_line")).alias("place"),
    )
    two_line_runs = pairs.select(
        array("hash", "next_hash").alias("run"),
        struct("document", first_line, col("next_number").alias("last_line")).alias(
            "place"
        ),
    )
    return one_line_runs.unionByName(two_line_runs)


def _find_later_occurrences(runs: DataFrame) -> DataFrame:
    run_stats = runs.groupBy("run").agg(
        F.min("place").alias("earliest"), count("*").alias("places")
    )
    repeated_runs = lookup_join(
        runs, run_stats.filter(col("places") > 1), "run", "inner"
    )
    return repeated_runs.filter(col("place") > col("earliest")).select("place.*")


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    drop_emptied: bool = False,
    min_texts: int = MIN_TEXTS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the earliest occurrence, and add ``n_removed_lines``.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters, or, at any length, if
    all its lines are boilerplate: non-code lines found in at least ``max(min_texts, min_share * row count)``
    distinct texts. Occurrences are ordered by ``doc_id``, then by position in the document. Runs are detected
    on the original input, so the first occurrence of every line is kept. Lines are split on ``\\n`` and
    compared by a 64-bit hash. Lines without words are ignored when matching and removed only from inside a
    deleted run. With ``drop_emptied``, rows that lose all their words are dropped.

    Null and empty texts are unchanged, and long texts are not truncated. Null IDs sort first. Rows with the
    same ID and text get the same result; other rows sharing an ID are ordered by text hash. Other columns
    are preserved, except that an existing ``n_removed_lines`` is replaced. Empty input returns no rows.
    """
    fingerprints = stage_as_table(winnow(docs, min_lines, min_chars)).rows
    min_doc_freq = max(min_texts, math.ceil(min_share * docs.count()))
    runs = _extend_matches(fingerprints).unionByName(
        _find_boilerplate_runs(docs, min_chars, min_doc_freq)
    )
    duplicate_runs = _find_later_occurrences(stage_as_table(runs).rows)
    duplicate_lines = duplicate_runs.select(
        "document", explode(sequence("first_line", "last_line")).alias("line")
    )
    deletions = stage_as_table(
        duplicate_lines.groupBy("document").agg(collect_set("line").alias("deleted")),
        size=coalesce(F.sum(96 + 8 * size("deleted")), lit(0)),
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), "deleted"
        )
        return concat_ws("\n", transform(retained_indices, lambda i: all_lines[i]))

    isolated_df = isolate_input_columns(docs, document=document_key(), text=col("text"))
    joined_df = lookup_join(
        isolated_df, deletions.rows, "document", "left", deletions.figures["size"]
    )
    text = when(isnull("deleted"), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )
    if drop_emptied:
        joined_df = joined_df.filter(isnull("deleted") | text.rlike(WORD_PATTERN))
    return restore(
        joined_df,
        docs,
        text=text,
        n_removed_lines=coalesce(array_size("deleted"), lit(0)).cast("long"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all texts with duplicate boilerplate and duplicate runs of at least 3 lines or 200 characters removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated_df = delete_repeated_lines(spread(docs))
    return deduplicated_df.select(
        "doc_id",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_removed_lines",
    )
