"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source and each source gets a sampling rate. A document is emitted ``floor(rate)`` times,
plus once more with probability equal to the rate's fractional part. Sampling uses a hash of the document id,
so it is deterministic across reruns and task retries, regardless of partitioning.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marketsift.llm.frames import (
    non_null_id,
    restore,
    isolate_input_columns,
    spread,
    word_count,
)
from marketsift.operators.merging import lookup_join
from marketsift.operators.ordering import number_rows
from marketsift.sources.tables import create_small_dataframe
from marketsift.workspace import stage_as_table

# Upper bound on the size of a row in the rates table, excluding the source name.
_RATE_BYTES = 96


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (word count by default) per source and return ``(source, source_size)``.

    Null sources form their own group, and a null size counts as 0.
    """
    total = coalesce(F.sum(word_count() if size is None else size), lit(0))
    return docs.groupBy("source").agg(total.cast("long").alias("source_size"))


def repetition_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute ``(source, source_size, target, rate)`` from one ``(source, source_size, weight)`` row per source.

    ``budget`` times the total size is allocated across sources by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed by weight until no target exceeds its cap. If every
    source is capped, the mix is under budget. A source with zero size or a null or non-positive weight gets rate 0.
    """
    if budget < 0 or max_rate <= 0:
        raise ValueError("budget must not be negative, and max_rate must be positive")
    weight = col("weight")
    cap = col("source_size") * float(max_rate)
    clamped_weight = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    staged = stage_as_table(
        sources.select("source", "source_size", clamped_weight.alias("weight")),
        total=F.sum("source_size"),
        weight=F.sum(weight),
    )
    total_target = budget * (staged.figures["total"] or 0)
    remaining = total_target
    weight_sum = staged.figures["weight"]
    num_capped = 0
    while weight_sum:
        exceeds_cap = weight * remaining / weight_sum > cap
        new_num_capped, capped_size, uncapped_weight = staged.rows.agg(
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, cap)),
            F.sum(when(~exceeds_cap, weight)),
        ).first()
        if new_num_capped <= num_capped:
            break
        remaining = total_target - capped_size
        weight_sum = uncapped_weight
        num_capped = new_num_capped
    target = (
        least(cap, weight * remaining / weight_sum)
        if weight_sum
        else when(weight > 0, cap).otherwise(0.0)
    )
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return staged.rows.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join ``rates`` to the documents on ``source``, replacing any existing columns with the same names."""
    rate_columns = {name: col(name) for name in rates.columns if name != "source"}
    return restore(
        _join_rates(isolate_input_columns(docs, source=struct("source")), rates),
        docs,
        **rate_columns,
    )


def repeat_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each row at its source's ``rate``, adding a zero-based ``copy`` index.

    All columns are preserved, except that an existing ``copy`` is replaced. Sampling ignores the text, so null,
    empty and long texts are treated alike. Rows with the same ``doc_id``, including null, share a random draw.
    Sources missing from ``rates`` are dropped, and empty input produces empty output.
    """
    draw = shiftrightunsigned(xxhash64(lit(seed), non_null_id()), 11) / float(1 << 53)
    joined = _join_rates(
        isolate_input_columns(docs, source=struct("source"), draw=draw),
        rates.select("source", "rate"),
    )
    rate, copies = col("rate"), col("copies")
    has_extra_copy = col("draw") < rate - floor(rate)
    resampled = (
        joined.withColumn(
            "copies", floor(rate).cast("int") + has_extra_copy.cast("int")
        )
        .filter(copies > 0)
        .withColumn("copy", explode(sequence(lit(0), copies - 1)))
    )
    return restore(resampled, docs, copy=col("copy"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    size: Column | None = None,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match ``weights``, given as a mapping or a ``(source, weight)`` DataFrame.

    Weights for duplicate sources are summed. See ``source_sizes``, ``repetition_rates`` and
    ``repeat_documents`` for edge cases.
    """
    if isinstance(weights, Mapping):
        weights = create_small_dataframe(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    weight_sums = weights.groupBy(col("source").alias("weighted_source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = source_sizes(docs, size).join(
        weight_sums, col("source").eqNullSafe(col("weighted_source")), "left"
    )
    return repeat_documents(docs, repetition_rates(sources, budget, max_rate), seed)


def _join_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join on a null-safe, struct-wrapped ``source`` key. Broadcast ``rates`` only if measured to be small."""
    rate_bytes = rates.agg(
        F.sum(zeroifnull(octet_length("source")) + _RATE_BYTES)
    ).first()[0]
    return lookup_join(
        df,
        rates.withColumn("source", struct("source")),
        "source",
        "left",
        rate_bytes or 0,
    )


def alternating_rates(sizes: DataFrame) -> DataFrame:
    """Compute rates, capped at 3, with weights cycling 1, 2, 3, 1, ... in source name order (nulls last)."""
    numbered = number_rows(
        stage_as_table(sizes), [asc_nulls_last("source")], "place", start=0
    )
    return repetition_rates(
        numbered.withColumn("weight", col("place") % 3 + 1), budget=1.0, max_rate=3.0
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes at ``alternating_rates``, with its source's size and target.

    Returns one row per input row, including duplicates and documents that were not sampled.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # A materialized row id distinguishes duplicate rows when their copies are counted.
    row_id = monotonically_increasing_id().alias("serial")
    doc_sizes = stage_as_table(
        spread(docs).select(row_id, "doc_id", "source", word_count().alias("size"))
    ).rows

    rates = alternating_rates(source_sizes(doc_sizes, col("size")))
    docs_with_rates = with_rates(doc_sizes, rates)
    resampled = repeat_documents(docs_with_rates, rates)

    # Union in the original rows to retain unsampled documents. Their ``copy`` is null, so counts are unaffected.
    return (
        resampled.unionByName(docs_with_rates, allowMissingColumns=True)
        .groupBy("serial", "doc_id", "size", "source_size", "target", "source")
        .agg(count("copy").alias("copies"))
        .withColumn("taken", col("size") * col("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )
