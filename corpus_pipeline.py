"""From raw documents to training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR

Each stage reads the previous stage's output, a table of ``doc_id, text, lang, source, n_chars``, and its
result is written as Parquet before the next stage starts. Every stage ignores extra columns, processes long
texts without truncation, and returns empty output for empty input. The last stage stores each chunk's token ids
and position, and the command then assembles them into ``OUT_DIR/sequences.parquet``.
"""

import argparse
import hashlib
import inspect
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, length, when, xxhash64

from marketsift import Store, build_session
from marketsift.llm import line_dedup, mixing, packing, quality, simhash
from marketsift.llm.frames import spread, word_count
from marketsift.sources.files import create_file, list_files, list_names
from marketsift.workspace import new_scratch_path, scratch_space

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

QUALITY_RULES = quality.QualityRules()


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null or empty text counts as too short. A null language or source forms its own group, outlier bounds are
    inclusive, and duplicate rows are either all kept or all dropped.
    """
    return quality.keep_good_documents(spread(docs.select(*COLUMNS)), QUALITY_RULES)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier, and recompute ``n_chars``.

    A document is dropped if this takes it below the quality rules' minimum word count. Documents with no lines
    removed pass through unchanged, even if null or empty. Null ids sort first, and rows with the same id and
    text get the same result.
    """
    deduplicated_df = line_dedup.delete_repeated_lines(spread(docs.select(*COLUMNS)))
    has_removed_lines = col("n_removed_lines") > 0
    n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    return (
        deduplicated_df.filter(
            ~has_removed_lines | (word_count() >= QUALITY_RULES.min_words)
        )
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a SimHash Hamming distance of at most 3.

    Null and empty texts have fingerprint 0, so they form one cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(
        spread(docs.select(*COLUMNS)), shingle_words=3, max_distance=3
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample the sources to weights of 1, 2, 3, 1, ... Copies of a document keep its id.

    A null source sorts last in that order. Null and empty texts have size 0 and are sampled at their source's rate.
    """
    rates = mixing.alternating_rates(mixing.source_sizes(docs))
    return mixing.repeat_documents(docs.select(*COLUMNS), rates).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks and assign each chunk a position in a sequence of at most 2048 tokens.

    Copies of a document are packed independently. Null or empty text yields one chunk containing only the EOS
    token id. Chunks of equal length are placed in id order.
    """
    return packing.packing_plan_with_ids(spread(docs.select("doc_id", "text")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def _stage_cache_key(spark: SparkSession, source: str) -> str:
    """Return a marker file name that hashes a stage's dependencies: input files, code and tokenizer directory."""
    input_fingerprint = (
        list_files(spark, source)
        .agg(count("*"), bit_xor(xxhash64("path", "length", "modified")))
        .first()
    )
    code = [
        Path(__file__).read_bytes(),
        *map(inspect.getsource, (quality, line_dedup, simhash, mixing, packing)),
    ]
    return (
        "_FROM_"
        + hashlib.sha256(
            repr([*input_fingerprint, code, os.environ.get("TOKENIZER_DIR")]).encode()
        ).hexdigest()
    )


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run the stages on a data directory's ``documents`` table, writing each result under ``out/STAGE``.

    Each stage attempt writes to its own numbered directory and records its cache key there on success. When
    ``out`` comes from an earlier run, a stage is skipped only if its cache key is unchanged. A stage's
    intermediate tables are released as soon as its result is written.
    """
    out = out or new_scratch_path(spark)
    source = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        cache_key = _stage_cache_key(spark, source)
        attempt = len(list_names(spark, f"{out}/{name}"))
        if cache_key not in list_names(spark, f"{out}/{name}/{attempt}"):
            attempt += 1
            with scratch_space(spark):
                stage(spark, spark.read.parquet(source), sf_dir).write.parquet(
                    f"{out}/{name}/{attempt}"
                )
            create_file(spark, f"{out}/{name}/{attempt}/{cache_key}")
        source = f"{out}/{name}/{attempt}"
    return spark.read.parquet(source)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="where each stage's result is kept")
    options = parser.parse_args()
    session = build_session()
    Store(session, options.out).export(
        "sequences", packing.assemble_sequences(run(session, options.data, options.out))
    )
