"""Detect and collapse periodic runs in text, such as those caused by generation loops and broken templates.

An enhanced suffix array is built over each text's words. A square (a word sequence occurring twice in a row) is
*branching* if the next word breaks the period. Its two halves then start suffixes in different children of one LCP
interval, so testing only the suffixes outside each interval's largest child finds all of them in O(n log n) tests
(Stoye and Gusfield, 2002; Abouelhoda, Kurtz and Ohlebusch, 2004). Every run ends in a branching square, and
left-rotating that square locates the start of the run.

Texts are independent, so the job is a single scan with no shuffle. Memory usage scales only with the longest text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from marketsift.functions import let
from marketsift.llm.frames import (
    restore,
    isolate_input_columns,
    words_with_whitespace,
    concat_range,
    text_or_empty,
)
from marketsift.llm.suffix_arrays import (
    child_intervals,
    build_lcp_array,
    match_lengths,
    build_suffix_array,
)
from marketsift.llm.tasks import (
    change_mask,
    sizes_to_offsets,
    chunk_ranges,
    concat_ranges,
    split_words,
    distribute_library,
    chunk_texts,
)

RESULT_SCHEMA = """struct<
    n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text: string
>"""

# Texts share one suffix array per chunk of this many bytes, which keeps its tables in the CPU cache.
_CHUNK_BYTES = 1 << 19

# Maximum number of candidate suffixes tested per batch.
_CANDIDATES_PER_BATCH = 1 << 20


def find_branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and period of every branching square."""
    suffixes, ranks = build_suffix_array(symbols)
    children = child_intervals(build_lcp_array(symbols, suffixes))
    small_children = np.flatnonzero(children.largest != np.arange(len(children.first)))
    sizes = (children.stop - children.first)[small_children]

    squares = [np.empty((2, 0), np.int64)]
    for first, stop in chunk_ranges(sizes_to_offsets(sizes), _CANDIDATES_PER_BATCH):
        child = np.repeat(small_children[first:stop], sizes[first:stop])
        starts = suffixes[
            concat_ranges(children.first[small_children[first:stop]], sizes[first:stop])
        ]
        depth = children.depth[child]
        right_rank = ranks[starts + depth]
        left_rank = ranks[starts - depth]
        largest = children.largest[child]
        in_interval = (children.low[child] <= right_rank) & (
            right_rank < children.high[child]
        )
        is_first_half = in_interval & (
            (right_rank < children.first[child]) | (children.stop[child] <= right_rank)
        )
        is_second_half = (
            (starts >= depth)
            & (children.first[largest] <= left_rank)
            & (left_rank < children.stop[largest])
        )
        squares.append([starts[is_first_half], depth[is_first_half]])
        squares.append([(starts - depth)[is_second_half], depth[is_second_half]])
    return tuple(np.concatenate(squares, axis=1))


def find_maximal_runs(symbols: np.ndarray) -> np.ndarray:
    """Return all runs of at least two periods as rows of starts, lengths and smallest periods.

    Runs are sorted by start, then period. Among squares with the same end position, the shortest is rotated first.
    Squares contained in its run are multiples of it and are merged into it, so a single word repeated n times
    takes O(n) steps instead of O(n^2).
    """
    starts, periods = find_branching_squares(symbols)
    ends = starts + 2 * periods
    order = np.lexsort((periods, ends))
    ends = ends[order]
    periods = periods[order]
    run_batches = [np.empty((3, 0), np.int64)]
    while len(ends):
        is_shortest = change_mask(ends)
        end = ends[is_shortest]
        period = periods[is_shortest]
        length = 2 * period + match_lengths(
            symbols, end - 2 * period - 1, end - period - 1, step=-1
        )
        run_batches.append([end - length, length, period])
        exceeds_run = 2 * periods > length[np.cumsum(is_shortest) - 1]
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    runs = np.concatenate(run_batches, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _examine(texts: pa.Array, min_words: int, min_periods: int) -> pa.StructArray:
    words, offsets = split_words(texts)
    text_ids = np.arange(len(texts))
    encoded = words.dictionary_encode()
    # Give each text a disjoint symbol range, with the last symbol as a sentinel, to prevent matches across texts.
    symbol_offsets = text_ids * (len(encoded.dictionary) + 1)
    symbols = encoded.indices.to_numpy() + np.repeat(symbol_offsets, np.diff(offsets))
    runs = find_maximal_runs(
        np.insert(symbols, offsets[1:], symbol_offsets + len(encoded.dictionary))
    )
    starts, lengths, periods = runs[
        :, runs[1] >= np.maximum(min_words, min_periods * runs[2])
    ]
    run_text_ids = np.searchsorted(offsets[1:] + text_ids, starts)
    starts = starts - run_text_ids

    n_opened, n_closed = (
        np.bincount(edges, minlength=len(words) + 1)
        for edges in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(n_opened - n_closed)[:-1] == 0
    collapsed_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    run_structs = pa.StructArray.from_arrays(
        [starts - offsets[run_text_ids], lengths, periods],
        ["start", "length", "period"],
    )
    runs_by_text = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(run_text_ids, minlength=len(texts))), run_structs
    )
    columns = {
        "n_words": np.diff(offsets),
        "runs": runs_by_text,
        "collapsed_text": pc.binary_join(collapsed_words, " "),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def find_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_periods: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text`` columns.

    A run is a maximal periodic span of at least ``min_words`` words and at least ``min_periods`` times its smallest
    period. Each run has a ``start`` (zero-based word index), ``length`` and ``period``. Runs may overlap or nest,
    and are sorted by start, then period. The collapsed text drops each run's words after its first period and
    joins the remaining words with single spaces.

    Null or empty text has no words, no runs and an empty collapsed text. Long text is not truncated. Rows are
    processed independently, so duplicates get identical results and ids are not used. Other columns are preserved,
    except that existing columns with the output names are overwritten. Empty input returns no rows.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    distribute_library(docs.sparkSession)
    detect_runs = partial(_examine, min_words=min_words, min_periods=min_periods)

    @arrow_udf(RESULT_SCHEMA)
    def periodic_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [detect_runs(chunk) for chunk in chunk_texts(texts, _CHUNK_BYTES)]
        )

    with_runs = isolate_input_columns(
        docs, found=periodic_runs(text_or_empty(text_col))
    )
    return restore(
        with_runs,
        docs,
        **{name: col("found")[name] for name in ("n_words", "runs", "collapsed_text")}
    )


def _remove_repeats(text: Column, runs: Column) -> Column:
    """Remove each run's words after its first period, preserving the rest of the text exactly.

    Runs can overlap and nest. However, once the starts and ends of the repeated spans are sorted independently,
    the ranges to keep are exactly those between the n-th end and the (n+1)-th start.
    """
    starts = sort_array(transform(runs, lambda run: run["start"] + run["period"]))
    ends = sort_array(transform(runs, lambda run: run["start"] + run["length"]))

    def concat_retained_ranges(tokens: Column) -> Column:
        keep_starts = array_prepend(ends, 0)
        keep_stops = array_append(starts, size(tokens))
        return array_join(
            zip_with(
                keep_starts,
                keep_stops,
                lambda start, stop: concat_range(tokens, start, stop),
            ),
            "",
        )

    return let(words_with_whitespace(text), concat_retained_ranges)


def collapse_periodic_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_periods: int = 3,
    keep_layout: bool = False,
) -> DataFrame:
    """Collapse ``text`` in rows where ``find_periodic_runs`` finds a run. Other texts and nulls are unchanged.

    Collapsed text is a single line by default. With ``keep_layout``, only dropped words and their leading whitespace
    are removed, which preserves paragraphs and indentation for line-based steps. Both modes keep the same words.
    Long text, duplicate rows and empty input are handled as in ``find_periodic_runs``. No other column changes.
    """
    with_runs = find_periodic_runs(
        isolate_input_columns(docs, text=col("text")), min_words, min_periods
    )
    collapsed = (
        _remove_repeats(col("text"), col("runs"))
        if keep_layout
        else col("collapsed_text")
    )
    return restore(
        with_runs, docs, text=when(size("runs") > 0, collapsed).otherwise(col("text"))
    )
