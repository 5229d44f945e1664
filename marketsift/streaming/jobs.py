"""Streaming jobs that process listing records, catalogue documents and fetched pages exactly once across restarts."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    current_timestamp,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketsift.functions.documents import number_or_null, string_or_null, get_field
from marketsift.functions.numbers import pound_price
from marketsift.functions.text import (
    MICROS_PER_SECOND,
    clock_micros,
    contains_any,
    day_of,
    first_label,
)
from marketsift.operators.cards import extract_cards
from marketsift.operators.merging import first_event_after, latest_per_key, lookup_join
from marketsift.plans.catalog.items import PRICE, parse_documents
from marketsift.plans.crawls.pages import BLOCK_MARKERS
from marketsift.plans.rentals.listings import RECORD_ORDER, latest_listings
from marketsift.plans.rentals.reports import is_monthly_rent
from marketsift.sites import classifieds
from marketsift.sites.listing import CITIES, OTHER_CITY, PAGE_COLUMNS
from marketsift.sources.files import list_names
from marketsift.sources.merged_table import MergedTable
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import (
    FILES_PER_BATCH,
    read_stream,
    create_small_dataframe,
)
from marketsift.workspace import (
    StagedDataFrame,
    scratch_space,
    run_concurrently,
    stage_as_table,
    task_count,
)

log = logging.getLogger(__name__)

# Keep unbounded state on disk in RocksDB, and use changelog checkpointing so commits upload only the changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

LIVE_SNAPSHOT = "live_listing_snapshot"
DAILY_RENTS = "daily_city_rent"

_SNAPSHOT_COLUMNS = (
    "record_id",
    "link",
    "site",
    "captured_at",
    "title",
    "address",
    "price",
    "bedrooms",
)
_SNAPSHOT_SCHEMA = """
    record_id bigint, link string, site string, captured_at timestamp_ntz, title string, address string,
    price double, bedrooms int
"""
_RENTS_SCHEMA = "capture_day date, city string, records bigint, total double, min_price double, max_price double"

VALIDATED = "validated_documents"

DAILY_FETCHES = "daily_fetches"
CARD_PAIRS = "card_detail_pairs"

# Maximum delay between a result page and a detail page for the detail page to match a card.
MAX_WAIT_MICROS = 3600 * MICROS_PER_SECOND

_DAY_MICROS = 86_400 * MICROS_PER_SECOND

# Size of one hashed key in a join's hash table.
_SLOT_BYTES = 32

_FETCHES_SCHEMA = (
    "site string, capture_day date, fetches bigint, failed bigint, blocked bigint"
)
_PAIRS_SCHEMA = "page_id bigint, card_pos int, link string, detail struct<wait_micros: bigint, id: bigint>"


# --- Running resumable streaming queries


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_merge_writer(
    table: MergedTable,
    stream_df: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that reduces each micro-batch to one row per key and merges it into the table."""

    def merge_batch(batch_df: DataFrame, number: int) -> None:
        if str(number) in table.batches:
            # A replayed batch must still be computed, or Spark cannot commit the query's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(str(number), reduce_batch(batch_df))

    return stream_df.writeStream.outputMode("update").foreachBatch(merge_batch)


def run_stream(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    """Run a checkpointed query over all available data, or indefinitely at the trigger interval ``every``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _apply_state_defaults(store.spark):
        query = (
            writer.option("checkpointLocation", store.path(f"progress/{name}"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


# --- Listing records: current snapshot and daily rents per city


def snapshot_table(store: Store) -> MergedTable:
    """Return the snapshot table maintained by ``stream_listing_snapshot``."""
    keep_latest = partial(latest_per_key, keys=["link"], order=RECORD_ORDER)
    return MergedTable(
        store.spark, store.path(LIVE_SNAPSHOT), _SNAPSHOT_SCHEMA, keep_latest
    )


def stream_listing_snapshot(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest record with a valid price for each link, regardless of arrival order.

    The stored table is the only state: each batch upserts its latest records, keeping the newer row per link.
    """
    store = open_store(spark, out)
    table = snapshot_table(store)
    records = read_stream(spark, data_dir, "listing_records", files_per_batch).select(
        *_SNAPSHOT_COLUMNS
    )
    run_stream(
        build_merge_writer(table, records, latest_listings), store, LIVE_SNAPSHOT, every
    )
    return table.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update output mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task. Partial aggregation combines them
    before the shuffle, and a row is new if its earliest and latest batch timestamps are equal.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    flagged_df = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(is_new)
    )
    return flagged_df.filter(col("_is_new")).drop("_is_new")


def _aggregate_rents(figures: DataFrame) -> DataFrame:
    return figures.groupBy("capture_day", "city").agg(
        F.sum("records").alias("records"),
        F.sum("total").alias("total"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def daily_rent_table(store: Store) -> MergedTable:
    """Return the aggregate table maintained by ``stream_daily_city_rent``. It stores ``total`` instead of the mean."""
    return MergedTable(
        store.spark, store.path(DAILY_RENTS), _RENTS_SCHEMA, _aggregate_rents
    )


def stream_daily_city_rent(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate record counts and rents per capture day and city, deduplicating redelivered records.

    A record may be redelivered at any time, so the state store keeps one small entry per record.
    """
    store = open_store(spark, out)
    table = daily_rent_table(store)
    records = read_stream(spark, data_dir, "listing_records", files_per_batch).filter(
        is_monthly_rent()
    )
    city = first_label(lower("address"), CITIES, OTHER_CITY)
    rents = records.select(
        "record_id",
        day_of("captured_at").alias("capture_day"),
        city.alias("city"),
        "price",
    )
    rent_metrics = deduplicate_stream(rents).select(
        "capture_day",
        "city",
        lit(1).cast("long").alias("records"),
        col("price").alias("total"),
        col("price").alias("min_price"),
        col("price").alias("max_price"),
    )
    run_stream(
        build_merge_writer(table, rent_metrics, _aggregate_rents),
        store,
        DAILY_RENTS,
        every,
    )
    return table.read().select(
        "capture_day",
        "city",
        "records",
        (col("total") / col("records")).alias("avg_price"),
        "min_price",
        "max_price",
    )


# --- Validating catalogue documents as they arrive


def validate_documents(lines: DataFrame) -> DataFrame:
    """Return each line with its ``outcome`` (loaded or a rejection reason) and, if loaded, its ``price``.

    A price is a JSON number or a string such as ``£45.20``. A missing price defaults to 0; a null is invalid.
    """
    raw_price = col("stated")
    price = when(raw_price.isNull(), 0.0).otherwise(
        coalesce(number_or_null(raw_price), pound_price(string_or_null(raw_price)))
    )
    outcome = (
        when(isnull("document"), "bad_document")
        .when(isnull("price"), "bad_price")
        .otherwise("loaded")
    )
    return (
        parse_documents(lines)
        .withColumn("stated", get_field("document", PRICE))
        .withColumn("price", when(isnotnull("document"), price))
        .select("doc_id", "doc", "price", outcome.alias("outcome"))
    )


def stream_catalog_load(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load documents with a parseable price and quarantine the rest with their raw text, each exactly once.

    Valid documents go to the ``outcome=loaded`` partition of ``validated_documents``, and rejected ones
    are partitioned by rejection reason. A single commit covers all partitions. Read the table from its
    root directory, so that the commit log excludes files from interrupted batches.
    """
    store = open_store(spark, out)
    path = store.path(f"{VALIDATED}.parquet")
    documents = validate_documents(
        read_stream(spark, data_dir, "catalog_docs", files_per_batch)
    )
    writer = (
        documents.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )
    run_stream(writer, store, VALIDATED, every)
    if any(name.startswith("outcome=") for name in list_names(spark, path)):
        stored_df = spark.read.schema(documents.schema).parquet(path)
    else:
        stored_df = create_small_dataframe(spark, [], documents.schema)
    counts = stored_df.select(
        count_if(col("outcome") == "loaded"), count_if(col("outcome") != "loaded")
    ).first()
    log.info("%d documents loaded, %d rejected", *counts)
    return stored_df.select("doc_id", "outcome", "price")


# --- Fetched pages: block monitoring and matching cards to detail pages


def _aggregate_fetches(figures: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("fetches", "failed", "blocked")]
    return figures.groupBy("site", "capture_day").agg(*sums)


def daily_fetch_table(store: Store) -> MergedTable:
    """Return the daily aggregate table maintained by ``stream_block_monitor``."""
    return MergedTable(
        store.spark, store.path(DAILY_FETCHES), _FETCHES_SCHEMA, _aggregate_fetches
    )


def stream_block_monitor(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count total, empty and blocked fetches per site and capture day as result pages arrive."""
    store = open_store(spark, out)
    table = daily_fetch_table(store)
    pages = read_stream(spark, data_dir, "result_pages", files_per_batch).withColumn(
        "html", lower("html")
    )
    fetches = pages.select(
        "site",
        day_of("captured_at").alias("capture_day"),
        lit(1).alias("fetches"),
        (coalesce("html", lit("")) == "").cast("int").alias("failed"),
        contains_any("html", BLOCK_MARKERS["activity_check"])
        .cast("int")
        .alias("blocked"),
    )
    run_stream(
        build_merge_writer(table, fetches, _aggregate_fetches),
        store,
        DAILY_FETCHES,
        every,
    )
    return table.read().withColumn(
        "trouble_share", (col("failed") + col("blocked")) / col("fetches")
    )


def _earliest_details(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("page_id", "card_pos", "link").agg(
        F.min("detail").alias("detail")
    )


def card_pair_table(store: Store) -> MergedTable:
    """Return the pair table maintained by ``stream_card_detail_match``; ``detail`` is null for unmatched cards."""
    return MergedTable(
        store.spark, store.path(CARD_PAIRS), _PAIRS_SCHEMA, _earliest_details
    )


def _with_adjacent_events(
    staged_batch: StagedDataFrame, log_path: str, number: int
) -> DataFrame:
    """Union a batch's events with previously logged events for the same links in the same or an adjacent hour."""
    spark = staged_batch.rows.sparkSession
    metrics = staged_batch.figures
    partitions = {f"day={day}" for day in metrics["days"]}.intersection(
        list_names(spark, log_path)
    )
    if not partitions:
        return staged_batch.rows
    event_log = spark.read.schema(staged_batch.rows.schema).parquet(
        *(f"{log_path}/{partition}" for partition in partitions)
    )
    bucket_keys = [
        xxhash64("link", floor(col("time") / MAX_WAIT_MICROS) + offset)
        for offset in (0, -1, 1)
    ]
    affected_buckets = staged_batch.rows.select(
        explode(array(*bucket_keys)).alias("slot")
    ).distinct()
    in_time_range = col("time").between(
        metrics["first"] - MAX_WAIT_MICROS, metrics["last"] + MAX_WAIT_MICROS
    )
    prior_events = event_log.filter((col("batch") < number) & in_time_range).withColumn(
        "slot", bucket_keys[0]
    )
    lookup_bytes = staged_batch.size * len(bucket_keys) * _SLOT_BYTES
    return staged_batch.rows.unionByName(
        lookup_join(prior_events, affected_buckets, "slot", "semi", lookup_bytes).drop(
            "slot"
        )
    )


def _process_pair_batch(
    store: Store, table: MergedTable, batch_df: DataFrame, number: int
) -> None:
    """Append a batch to the event log and concurrently merge pairs whose card or matched detail page is new.

    The log is partitioned by capture day, and only partitions within an hour of the batch's events are read.
    A replayed batch is logged twice, which does not change the earliest detail page for any card.
    """
    log_path = store.path(f"{CARD_PAIRS}_sightings")
    start_day, day, end_day = (
        floor((col("time") + hours * MAX_WAIT_MICROS) / _DAY_MICROS)
        for hours in (-1, 0, 1)
    )
    staged_batch = stage_as_table(
        batch_df.withColumn("batch", lit(number)),
        first=F.min("time"),
        last=F.max("time"),
        days=array_union(collect_set(start_day), collect_set(end_day)),
    )
    if not staged_batch.size:
        return
    num_partitions = max(
        store.spark.sparkContext.defaultParallelism, task_count(staged_batch.size, 1)
    )
    partitioned_df = staged_batch.rows.withColumn("day", day).repartitionByRange(
        num_partitions, "time", "page_id", "detail_id"
    )
    append_to_log = partial(
        partitioned_df.write.partitionBy("day").mode("append").parquet, log_path
    )
    merge_pairs = partial(
        _merge_pairs,
        table,
        _with_adjacent_events(staged_batch, log_path, number),
        number,
    )
    run_concurrently(batch_df.sparkSession, [append_to_log, merge_pairs])


def _merge_pairs(table: MergedTable, sightings: DataFrame, number: int) -> None:
    cards = sightings.filter(col("page_id").isNotNull())
    details = sightings.filter(col("detail_id").isNotNull()).withColumn(
        "fetch", struct("detail_id", "batch")
    )
    pairs = first_event_after(cards, details, "link", "time", "fetch", MAX_WAIT_MICROS)
    changed_pairs = pairs.filter(greatest("batch", "event.id.batch") == number)
    matched_fetch = struct(
        col("event.delay").alias("wait_micros"), col("event.id.detail_id").alias("id")
    )
    detail = when(col("event").isNotNull(), matched_fetch).alias("detail")
    table.merge(
        str(number),
        _earliest_details(changed_pairs.select("page_id", "card_pos", "link", detail)),
    )


def stream_card_detail_match(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match each classifieds card to the first detail page fetched for it within the next hour, if any.

    Either side may arrive first, and a late page may be a better match. A stream-stream join would keep
    both sides in memory indefinitely and match every card of a promoted advert with every fetch of it.
    Instead, both sides are reduced to link and time, logged, and matched per batch with an as-of join.
    """
    store = open_store(spark, out)
    table = card_pair_table(store)
    pages = read_stream(spark, data_dir, "result_pages", files_per_batch).filter(
        col("site") == classifieds.SITE
    )
    cards = extract_cards(pages, classifieds.LAYOUT.only("link"), PAGE_COLUMNS).filter(
        col("card.link").isNotNull()
    )
    details = read_stream(spark, data_dir, "detail_pages", files_per_batch).filter(
        col("html").isNotNull()
    )
    event_time = clock_micros("captured_at").alias("time")
    events = cards.select("card.link", event_time, "page_id", "card_pos").unionByName(
        details.select(col("url").alias("link"), event_time, "detail_id"),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        with scratch_space(spark):
            _process_pair_batch(store, table, batch_df, number)

    run_stream(events.writeStream.foreachBatch(process_batch), store, CARD_PAIRS, every)
    wait_seconds = floor(col("detail.wait_micros") / MICROS_PER_SECOND).alias(
        "wait_seconds"
    )
    return table.read().select(
        "page_id", "card_pos", "link", col("detail.id").alias("detail_id"), wait_seconds
    )
