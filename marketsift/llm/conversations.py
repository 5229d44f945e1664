"""Repair conversations so that each has an optional system turn followed by user/assistant pairs.

The input has one ``(conv_id, turn, role, text)`` row per turn. ``role_edits`` finds the minimum-cost repair with
dynamic programming, checkpointing its cost vectors only every sqrt(n) rows.

Conversations are first split by size. Short ones are shuffled once and repaired within a single row. Long ones stay
distributed: their blocks are processed in parallel, and only small per-block summaries are aggregated to propagate
checkpoints backward and states forward. Both paths produce the same edits.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    flatten,
    floor,
    get,
    inline_outer,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    right,
    row_number,
    rtrim,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from marketsift.functions import ColumnOrName, let
from marketsift.llm.role_edits import (
    OTHER,
    START,
    UNUSABLE,
    EditCosts,
    EditSearch,
    entries,
)
from marketsift.llm.tasks import Batches, distribute_library
from marketsift.operators.merging import lookup_join
from marketsift.operators.ordering import running_total
from marketsift.workspace import stage, stage_as_table

FAULTS = ("blank", "duplicate", "truncated")

# Conversations that exceed either limit are split into blocks.
MAX_SHORT_ROWS = 20_000
MAX_SHORT_BYTES = 8 << 20

# Allowed role transitions, as pairs of role initials.
_VALID_TRANSITIONS = ("su", "ua", "au")
_ROLES = {"u": "user", "a": "assistant"}

_WHITE_SPACE = " \t\n\v\f\r"
_SORT_COLUMNS = ("turn", "role", "text")

# Upper bound on the size of a conversation id in a join's hash table.
_KEY_BYTES = 128

_COUNT_COLUMNS = (*FAULTS, "illegal", "cost")
_REPORT_SCHEMA = f"gaps bigint, {' bigint, '.join(_COUNT_COLUMNS)} bigint, audit string, repaired_sha256 string"
_REPORTS_PER_BATCH = 1024


# --- Row validation and encoding


def _flag_row_fault(is_duplicate: Column) -> Column:
    """Build a row struct with its first matching ``fault``. The structs sort in conversation order, duplicates last."""
    last_character = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_character == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_character.isin(".", "!", "?"), "truncated")
    )
    return struct(*_SORT_COLUMNS, is_duplicate.alias("is_repeat"), fault.alias("fault"))


def _encode_roles(rows: ColumnOrName) -> Column:
    """Encode an array of flagged rows as a string in the ``role_edits`` alphabet."""

    def encode_row(row: Column) -> Column:
        initial = left(row["role"], lit(1))
        role_code = when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
        return when(row["fault"].isNull(), role_code).when(
            row["fault"] == "truncated", upper(role_code)
        )

    return array_join(transform(rows, encode_row), "", UNUSABLE)


def _make_search_udf(
    return_type: str, costs: EditCosts, function: Callable[..., Any]
) -> Callable[..., Column]:
    """Wrap ``function(search, *values)`` in an Arrow UDF. Only role codes and costs are sent to Python, never text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def search_edits(*columns: pa.Array) -> pa.Array:
        search = EditSearch(costs)
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([function(search, *values) for values in rows], arrow_type)

    return arrow_udf(search_edits, return_type)


# --- Splitting conversations into parts that can be repaired independently


def _prepare_short_conversations(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged = turns.repartition("conversation").select(
        "conversation", _flag_row_fault(is_duplicate).alias("row")
    )
    grouped = flagged.groupBy("conversation").agg(
        sort_array(collect_list("row")).alias("rows")
    )
    return grouped.withColumns(
        {
            "part": lit(0).cast("long"),
            "state": lit(START),
            "turns_before": lit(0).cast("long"),
        }
    ).withColumns({"after": lit(None).cast("array<double>"), "is_whole": lit(True)})


def _split_into_blocks(turns: DataFrame) -> DataFrame:
    """Split each n-row conversation into about sqrt(n) blocks of ``(conversation, part, rows, letters)``."""
    with_row_ids = stage_as_table(
        turns.withColumn("copy", monotonically_increasing_id())
    )
    numbered = stage_as_table(
        running_total(with_row_ids, ["conversation"], [*_SORT_COLUMNS, "copy"], lit(1))
    ).rows
    by_content = numbered.groupBy("conversation", "role", sha2("text", 256))
    first_occurrences = by_content.agg(
        F.min("running_total").alias("running_total"), lit(True).alias("is_first")
    )
    join_keys = ["conversation", "running_total"]
    flagged = numbered.join(
        first_occurrences.select(*join_keys, "is_first"), join_keys, "left"
    ).select(
        "conversation",
        floor((col("running_total") - 1) / ceil(sqrt("group_total"))).alias("part"),
        _flag_row_fault(col("is_first").isNull()).alias("row"),
    )
    grouped = flagged.groupBy("conversation", "part").agg(
        sort_array(collect_list("row")).alias("rows")
    )
    return stage_as_table(grouped.withColumn("letters", _encode_roles("rows"))).rows


def _scan_block_summaries(
    blocks: DataFrame,
    summary: Column,
    scan: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Apply ``scan`` to each conversation's ordered block summaries and explode the result to one row per block."""
    summaries = blocks.select(
        "conversation", struct("part", summary.alias("summary")).alias("block")
    )
    grouped = summaries.groupBy("conversation").agg(
        sort_array(collect_list("block")).alias("blocks")
    )
    scanned = grouped.select(
        "conversation", scan(col("blocks.summary")).alias("folded")
    )
    exploded = scanned.select(
        "conversation", size("folded").alias("parts"), posexplode("folded")
    )
    return stage_as_table(
        exploded.toDF("conversation", "parts", "part", output_col)
    ).rows


def _prepare_long_conversations(turns: DataFrame, costs: EditCosts) -> DataFrame:
    blocks = _split_into_blocks(turns)
    join_keys = ["conversation", "part"]
    cost_matrix_udf = _make_search_udf(
        "array<array<double>>", costs, EditSearch.crossing
    )
    checkpoints_udf = _make_search_udf(
        "array<array<double>>", costs, EditSearch.checkpoints
    )
    checkpoints = _scan_block_summaries(
        blocks, cost_matrix_udf("letters"), checkpoints_udf, "after"
    ).drop("parts")

    outcomes_udf = _make_search_udf("array<array<bigint>>", costs, EditSearch.outcomes)
    entries_udf = _make_search_udf(
        "array<array<bigint>>", costs, lambda _, block_outcomes: entries(block_outcomes)
    )
    entry_states = _scan_block_summaries(
        blocks.join(checkpoints, join_keys),
        outcomes_udf("letters", "after"),
        entries_udf,
        "entry",
    )
    boundaries = entry_states.join(checkpoints, join_keys).select(
        *join_keys,
        col("entry")[0].cast("int").alias("state"),
        col("entry")[1].alias("turns_before"),
        when(col("part") < col("parts") - 1, col("after")).alias("after"),
    )
    return (
        blocks.drop("letters")
        .join(boundaries, join_keys)
        .withColumn("is_whole", lit(False))
    )


# --- Repairs


def _edits(costs: EditCosts) -> Column:
    """Combine a part's ``rows`` and edit ``script`` into an array of edit structs."""
    role_map = create_map(*(lit(name) for pair in _ROLES.items() for name in pair))

    def build_edit(step: Column, row: Column) -> Column:
        opcode = left(step, lit(1))
        row = when(opcode != "I", row)
        base_cost = (
            when(opcode == "I", costs.insert)
            .when(opcode == "R", costs.rerole)
            .otherwise(0)
        )
        truncation_penalty = when(
            row["fault"] == "truncated", costs.truncated
        ).otherwise(0)
        return struct(
            opcode.alias("edit"),
            *(row[name].alias(name) for name in ("turn", "role", "fault")),
            when(opcode == "K", row["role"])
            .otherwise(role_map[right(step, lit(1))])
            .alias("new_role"),
            coalesce(row["text"], lit("")).alias("text"),
            when(opcode == "D", costs.delete)
            .otherwise(base_cost + truncation_penalty)
            .alias("cost"),
        )

    def build_row_edits(steps: Column, row: Column) -> Column:
        starts = sequence(lit(1), length(steps), lit(2))
        return transform(
            starts, lambda start: build_edit(substring(steps, start, 2), row)
        )

    return flatten(
        zip_with(
            regexp_extract_all("script", lit("(?:I.)*[DKR].|(?:I.)+"), 0),
            "rows",
            build_row_edits,
        )
    )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    short_rows: int = MAX_SHORT_ROWS,
    short_bytes: int = MAX_SHORT_BYTES,
) -> DataFrame:
    """Return each conversation's minimum-cost repair as ``(conv_id, part, is_whole, turns_before, edits)``.

    A short conversation has a single part, 0, with ``is_whole`` set. ``edits`` is an ordered array of structs holding
    the ``edit`` code (Keep, Rerole, Delete, or Insert for a new turn with empty text), the row's ``turn``, ``role``
    and ``text``, its ``new_role``, the ``cost`` and its first ``fault``, if any. A ``blank`` row contains only
    whitespace, and a ``duplicate`` has the same role and text as an earlier row; both are always deleted. A
    ``truncated`` row does not end in ``.``, ``!`` or ``?``. Roles are matched on their first character. Ties between
    equal-cost repairs are broken by the ASCII order of their edit codes.

    Rows are sorted by turn (nulls first), then role and text, so a repeated row counts as a duplicate. Null roles and
    texts are treated as empty, and rows with a null id form one conversation. There is no limit on text or
    conversation length. Other columns are ignored, and empty input produces no rows.
    """
    distribute_library(turns.sparkSession)
    string_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    df = turns.select(
        struct("conv_id").alias("conversation"), col("turn").cast("long"), *string_cols
    )
    n_bytes = F.sum(octet_length("role") + octet_length("text"))
    size_flags = df.groupBy("conversation").agg(
        ((count("*") > short_rows) | (n_bytes > short_bytes)).alias("is_long")
    )
    long_ids = stage(size_flags.where(col("is_long")).select("conversation"))
    if long_ids.size:
        short_turns, long_turns = (
            lookup_join(
                df, long_ids.rows, "conversation", how, long_ids.size * _KEY_BYTES
            )
            for how in ("anti", "semi")
        )
        parts = _prepare_short_conversations(short_turns).unionByName(
            _prepare_long_conversations(long_turns, costs)
        )
    else:
        parts = _prepare_short_conversations(df)

    script_udf = _make_search_udf("string", costs, EditSearch.script)
    with_scripts = parts.withColumn(
        "script", script_udf(_encode_roles("rows"), "state", "after")
    )
    return with_scripts.select(
        "conversation.conv_id",
        "part",
        "is_whole",
        "turns_before",
        _edits(costs).alias("edits"),
    )


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Apply the edits from ``repair_conversations`` and return one row per repaired turn, numbered from 0."""
    retained_edits = F.filter("edits", lambda edit: edit["edit"] != "D")
    exploded = repairs.select(
        "conv_id",
        "turns_before",
        posexplode_outer(retained_edits).alias("place", "kept"),
    )
    return exploded.where(col("place").isNotNull()).select(
        "conv_id",
        (col("turns_before") + col("place")).alias("turn"),
        col("kept.new_role").alias("role"),
        "kept.text",
    )


def _pair_prompts_and_responses(repairs: DataFrame) -> DataFrame:
    """Pair the ``prompt`` and ``response`` edits of each ``exchange``. A side that falls in another part is null."""
    turns = F.filter(
        "edits", lambda edit: (edit["edit"] != "D") & ~edit["new_role"].startswith("s")
    )

    def pair_turns(edits: Column) -> Column:
        offset = get(edits, 0)["new_role"].startswith("a").cast("int")

        def build_exchange(i: Column) -> Column:
            exchange_index = shiftright(col("turns_before") + i, 1).alias("exchange")
            return struct(
                exchange_index,
                get(edits, i).alias("prompt"),
                get(edits, i + 1).alias("response"),
            )

        return when(
            size(edits) > 0,
            transform(sequence(-offset, size(edits) - 1, lit(2)), build_exchange),
        )

    return repairs.select("conv_id", inline_outer(let(turns, pair_turns))).where(
        isnotnull("exchange")
    )


def repaired_exchanges(repairs: DataFrame) -> DataFrame:
    """Convert repairs to ``(conv_id, exchange, prompt, response, flaw)`` training pairs, numbered from 0.

    Repairs may insert empty responses to make roles alternate, and a model should not be trained on those. ``flaw`` is
    the first of ``inserted``, ``reroled`` and ``truncated`` that applies to either turn, or null for a clean pair.

    System turns are excluded, and conversations without pairs produce no rows. Malformed rows are handled by
    ``repair_conversations``. Turns are paired within each part; only pairs that span a part boundary are shuffled.
    """
    is_complete = isnotnull("prompt") & isnotnull("response")
    pair_cols = ("prompt", "response")
    partial_pairs = _pair_prompts_and_responses(repairs.where(~col("is_whole"))).where(
        ~is_complete
    )
    merged_pairs = partial_pairs.groupBy("conv_id", "exchange").agg(
        *(F.max(name).alias(name) for name in pair_cols)
    )
    pairs = (
        _pair_prompts_and_responses(repairs)
        .where(is_complete)
        .unionByName(merged_pairs)
    )

    def either_turn_has(field: str, value: str) -> Column:
        return lit(value).isin(*(col(name)[field] for name in pair_cols))

    flaw = when(either_turn_has("edit", "I"), "inserted").when(
        either_turn_has("edit", "R"), "reroled"
    )
    flaw = flaw.when(either_turn_has("fault", "truncated"), "truncated").alias("flaw")
    return pairs.select(
        "conv_id",
        "exchange",
        *(col(name)["text"].alias(name) for name in pair_cols),
        flaw,
    )


# --- Per-conversation repair report


def _summarize_parts(repairs: DataFrame) -> DataFrame:
    def count_matching(values: Column, predicate: Callable[..., Column]) -> Column:
        return size(F.filter(values, predicate))

    def is_invalid_transition(initial: Column, i: Column) -> Column:
        return ~concat(get("initials", i - 1), initial).isin(*_VALID_TRANSITIONS)

    def format_line(edit: Column) -> Column:
        return concat(edit["new_role"], lit(":"), edit["text"])

    initials = transform(array_compact("edits.role"), lambda role: left(role, lit(1)))
    return repairs.withColumns(
        {"initials": initials, "turns": array_distinct(array_compact("edits.turn"))}
    ).select(
        "conv_id",
        "part",
        "is_whole",
        *(
            (size("edits") - size(array_remove("edits.fault", fault))).alias(fault)
            for fault in FAULTS
        ),
        count_matching(col("initials"), is_invalid_transition).alias("illegal"),
        aggregate(
            "edits.cost", lit(0).cast("long"), lambda total, cost: total + cost
        ).alias("cost"),
        get("initials", 0).alias("first_initial"),
        try_element_at("initials", lit(-1)).alias("last_initial"),
        array_min("turns").alias("first_turn"),
        array_max("turns").alias("last_turn"),
        size("turns").alias("turns"),
        array_join("edits.edit", "").alias("audit"),
        array_join(transform("edits", format_line), "\n")
        .cast("binary")
        .alias("transcript"),
    )


def _merge_part_summaries(parts: Iterable[dict[str, Any]]) -> dict[str, Any]:
    """Merge a conversation's part summaries in one pass, including gaps and invalid transitions at part boundaries."""
    report = dict.fromkeys(("gaps", *_COUNT_COLUMNS), 0)
    audit = []
    digest = hashlib.sha256()
    last_initial = None
    last_turn = None
    separator = b""
    for part in parts:
        for name in _COUNT_COLUMNS:
            report[name] += part[name]
        report["illegal"] += (
            last_initial is not None
            and last_initial + part["first_initial"] not in _VALID_TRANSITIONS
        )
        last_initial = part["last_initial"]
        if part["turns"]:
            boundary_gap = (
                0 if last_turn is None else max(0, part["first_turn"] - last_turn - 1)
            )
            last_turn = part["last_turn"]
            report["gaps"] += (
                boundary_gap + last_turn - part["first_turn"] + 1 - part["turns"]
            )
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
        audit.append(part["audit"])
    gaps = report["gaps"] if report["gaps"].bit_length() < 64 else None
    return report | {
        "gaps": gaps,
        "audit": "".join(audit),
        "repaired_sha256": digest.hexdigest(),
    }


def _iter_reports(batches: Batches) -> Iterator[dict[str, Any]]:
    for conv_id, parts in groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    ):
        yield {"conv_id": conv_id, **_merge_part_summaries(parts)}


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Summarize the faults and edits from ``repair_conversations`` in one row per conversation.

    ``gaps`` counts the missing turn numbers between the minimum and maximum turn; it ignores null turns and is null
    on overflow. Each of the ``FAULTS`` has a count column, and ``illegal`` counts invalid role transitions.
    ``audit`` is the concatenated edit codes, and ``repaired_sha256`` is the digest of the repaired turns formatted
    as ``role:text`` lines. SHA-256 must be computed sequentially, so the parts of a long conversation stream
    through a single task, one part in memory at a time. ``repaired_turns`` has no such step.
    """
    schema = StructType(
        [repairs.schema["conv_id"], *StructType.fromDDL(_REPORT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def build_report_batches(batches: Batches) -> Batches:
        reports = _iter_reports(batches)
        while chunk := list(islice(reports, _REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    summaries = _summarize_parts(repairs)
    sorted_parts = (
        summaries.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        summaries.where(col("is_whole"))
        .union(sorted_parts)
        .mapInArrow(build_report_batches, schema)
    )
