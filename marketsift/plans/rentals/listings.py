"""Rental listing pipelines, from each site's stored pages to one current row per listing.

Extraction skips malformed cards and pages without failing. The snapshot holds each listing's latest record
with a valid price across all sites, and is fully rebuilt and published atomically. Alternatively, weekly
deliveries can be upserted into a table.

Two ledgers are stored alongside the merged table. ``files`` tracks fully merged input files, so a run
reads only new ones. ``records`` holds each batch's records partitioned by week, so a redelivered record
is deduplicated by its id regardless of which file it arrives in.
"""

import logging
import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from marketsift.functions.numbers import above
from marketsift.functions.text import canonical_link, fold_address, week_of
from marketsift.operators.comparing import diff_versions
from marketsift.operators.merging import latest_per_key
from marketsift.sites import aggregator, classifieds, portal
from marketsift.sites.listing import (
    LISTING_COLUMNS,
    MEASURES,
    RentalSite,
    enrich_cards,
    parse_pages,
    stage_cards,
)
from marketsift.sources.files import export_csv, list_files
from marketsift.sources.merged_table import MergedTable
from marketsift.sources.store import Destination, NothingToStore, Store, open_store
from marketsift.sources.tables import (
    Source,
    read_files,
    read_table,
    create_small_dataframe,
    repartition_pages,
    table_path,
)
from marketsift.workspace import (
    ObservedMetrics,
    new_scratch_path,
    run_concurrently,
    stage,
)

log = logging.getLogger(__name__)

RENTAL_SITES = classifieds.LISTINGS, aggregator.LISTINGS, portal.LISTINGS

SNAPSHOT = "listing_snapshot"
SNAPSHOT_COLUMNS = (
    "record_id",
    "link",
    "site",
    "captured_at",
    "title",
    "address",
    "price",
    *MEASURES,
)

# Prices at or below this many pesos indicate a parsing failure or an inactive listing.
PRICE_FLOOR = 1000

# Ordering columns for a listing's records; the record with the greatest values is the latest.
RECORD_ORDER = ("captured_at", "record_id")

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%.
SKETCH_BITS = 14

HISTORY = "listing_history"

_SCHEMA = """
    link string, record_id bigint, site string, title string, address string, price double,
    first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint
"""
_MERGED_FILES = f"{HISTORY}/files"


# --- Record extraction from stored pages


def extract_site_listings(
    spark: SparkSession, folder: str, *sites: RentalSite
) -> DataFrame:
    """Extract standardized rental records, tagged with their ``site``, in one scan of the result pages.

    Logs a warning if any pages have no cards, which often means the crawler was blocked.
    """
    result_pages = read_table(spark, folder, "result_pages")
    observed_pages = ObservedMetrics(
        parse_pages(repartition_pages(result_pages), sites),
        empty=count_if(size("cards") == 0),
        example=F.min(when(size("cards") == 0, col("page_id"))),
    )
    cards = stage_cards(observed_pages.rows, sites)
    metrics = {
        **observed_pages.figures(),
        "sites": ", ".join(site.name for site in sites),
    }
    if metrics["empty"]:
        log.warning(
            "%(empty)d of %(count)d %(sites)s pages have no cards, such as page %(example)d",
            metrics,
        )
    detail_pages = read_table(spark, folder, "detail_pages")
    return enrich_cards(cards, repartition_pages(detail_pages), sites).select(
        "site", *LISTING_COLUMNS
    )


def extract_classified_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract classifieds listings, parsing area and amenities from each description."""
    return extract_site_listings(spark, data_dir, classifieds.LISTINGS).drop("site")


def extract_aggregator_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract aggregator listings, with decoded links and amenities from their detail pages."""
    return extract_site_listings(spark, data_dir, aggregator.LISTINGS).drop("site")


def extract_portal_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract portal listings, enriched from specification tables; listings that are not active get price 0."""
    return extract_site_listings(spark, data_dir, portal.LISTINGS).drop("site")


def extract_portal_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each portal listing's area, rooms, amenities and status (active, inactive or unreadable)."""
    detail_pages = read_table(spark, data_dir, "detail_pages")
    return portal.extract_spec_sheets(repartition_pages(detail_pages))


def extract_portal_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract price, rooms and area from each portal card, for crawls that fetched no detail pages."""
    result_pages = read_table(spark, data_dir, "result_pages")
    return portal.card_summaries(repartition_pages(result_pages))


def export_classified_csv(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Export the classifieds site's cards to ``classified_cards.csv`` and return the rows read back from it."""
    result_pages = read_table(spark, data_dir, "result_pages")
    card_summaries = classifieds.extract_card_summaries(repartition_pages(result_pages))
    return export_csv(
        card_summaries, open_store(spark, out).path("classified_cards.csv")
    )


# --- Listing snapshot


def is_priced() -> Column:
    """Return a predicate that is true for records with a valid price."""
    return above("price", PRICE_FLOOR)


def latest_listings(
    records: DataFrame, order: tuple[str, ...] = RECORD_ORDER, per: tuple[str, ...] = ()
) -> DataFrame:
    """Return the latest record with a valid price per link, so a later unpriced record cannot overwrite it."""
    latest = latest_per_key(records.filter(is_priced()), ["link", *per], order)
    return latest.withColumn("address", fold_address("address"))


def replace_snapshot(
    store: Store, snapshot: DataFrame, has_records: bool, fail_if_empty: bool
) -> DataFrame:
    """Publish a new snapshot and return the stored rows. Nothing is written if there were no input records."""
    if not has_records:
        message = "no site delivered any record; the stored snapshot is left as it is"
        if fail_if_empty:
            raise NothingToStore(message)
        log.error(message)
        return snapshot.limit(0)
    log.info(
        "the snapshot holds %d listings", store.replace(SNAPSHOT, snapshot)["count"]
    )
    return store.read(SNAPSHOT, snapshot.schema)


def _log_source_count(site: str, records: int) -> None:
    if records:
        log.info("%s delivered %d records", site, records)
    else:
        log.warning("%s delivered no records; going on without it", site)


def rental_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and status per expected rental site: ``ok``, ``warning`` if empty, ``failed`` if all are empty."""
    sites = read_table(spark, data_dir, "sites")
    expected_sites = sites.filter(col("kind") == "rental").select("site")
    listing_records = read_table(spark, data_dir, "listing_records")
    site_stats = listing_records.groupBy("site").agg(
        count("*").alias("records"),
        count_if(is_priced()).alias("priced"),
        F.max("captured_at").alias("last_capture"),
    )
    any_site_has_records = F.max("records").over(Window.partitionBy()) > 0
    status = (
        when(col("records") > 0, "ok")
        .when(any_site_has_records, "warning")
        .otherwise("failed")
    )
    return (
        expected_sites.join(site_stats, "site", "left")
        .fillna(0)
        .withColumn("verdict", status)
    )


def consolidate_listings(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    fail_if_empty: bool = False,
) -> DataFrame:
    """Merge the records from all sites into a new snapshot and overwrite the stored one.

    Logs a warning for each site with no records. If there are no records at all, nothing is written, and
    the job returns an empty DataFrame or, with ``fail_if_empty``, raises ``NothingToStore``.
    """
    records = read_table(spark, data_dir, "listing_records")
    site_counts = (
        rental_source_health(spark, data_dir).select("site", "records").collect()
    )
    for row in site_counts:
        _log_source_count(*row)
    has_records = any(row.records for row in site_counts) or not records.isEmpty()
    snapshot = latest_listings(records.select(*SNAPSHOT_COLUMNS))
    return replace_snapshot(
        open_store(spark, out), snapshot, has_records, fail_if_empty
    )


def refresh_snapshot_from_cards(
    card_records: DataFrame, store: Store, fail_if_empty: bool
) -> DataFrame:
    """Log the card record count per site and overwrite the snapshot with the latest record per listing."""
    site_count_exprs = {
        site.name: count_if(col("site") == site.name) for site in RENTAL_SITES
    }
    staged = stage(card_records, **site_count_exprs)
    for site in site_count_exprs:
        _log_source_count(site, staged.figures[site])
    snapshot = latest_listings(staged.rows, ("captured_at", "page_id", "card_pos"))
    return replace_snapshot(store, snapshot, staged.size > 0, fail_if_empty)


def rental_snapshot_from_pages(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    fail_if_empty: bool = False,
) -> DataFrame:
    """Build a new snapshot from the three rental sites' stored pages and overwrite the stored one.

    The records are checkpointed, so per-site counts are known before the snapshot is modified. Empty
    input is handled as in ``consolidate_listings``.
    """
    return refresh_snapshot_from_cards(
        extract_site_listings(spark, data_dir, *RENTAL_SITES),
        open_store(spark, out),
        fail_if_empty,
    )


def _build_weekly_snapshots(records: DataFrame) -> tuple[DataFrame, dict[date, str]]:
    """Deduplicate all deliveries in one shuffle. Return the listings with their ``week_start``, and a label per week.

    A label combines the week's start date (Monday) with a checksum, so it changes when that week's snapshot changes.
    """
    spark = records.sparkSession
    scratch_path = new_scratch_path(records.sparkSession)
    deliveries = records.select(
        *SNAPSHOT_COLUMNS, week_of("loaded_at").alias("week_start")
    ).dropna(subset="week_start")
    deduplicated = latest_listings(deliveries, per=("week_start",))
    write_task = partial(
        deduplicated.write.partitionBy("week_start").parquet, scratch_path
    )
    weeks, _ = run_concurrently(
        spark, [deliveries.select("week_start").distinct().collect, write_task]
    )
    listings = spark.read.schema(deduplicated.schema).parquet(scratch_path)
    checksums = dict(
        listings.groupBy("week_start")
        .agg(F.hex(bit_xor(xxhash64(*SNAPSHOT_COLUMNS))))
        .collect()
    )
    return listings, {
        week: f"{week}_{checksums.get(week, 'empty')}" for (week,) in sorted(weeks)
    }


def publish_snapshot_versions(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Publish each weekly delivery as a new snapshot version, oldest first, and return the rows of every version.

    A delivery is the set of records loaded in one week, and is deduplicated independently. The snapshot is opened
    by name after each refresh. These reads are not evaluated until after the last refresh, but each still returns
    the complete ``version`` it opened. A repeated or resumed run skips completed refreshes, up to the first week
    whose snapshot has changed since it was published.
    """
    store = open_store(spark, out).as_parquet()
    listings, labels = _build_weekly_snapshots(
        read_table(spark, data_dir, "listing_records")
    )
    schema = listings.drop("week_start").schema
    history = store.versions(SNAPSHOT)
    versions_by_label = {version.label: version for version in history}
    reusable_versions = [
        versions_by_label[label]
        for label in takewhile(versions_by_label.__contains__, labels.values())
    ]
    if (
        reusable_versions
        and len(reusable_versions) == len(labels)
        and reusable_versions[-1] != history[-1]
    ):
        reusable_versions.pop()
    if history:
        store.register(SNAPSHOT)

    def tag_version(df: DataFrame, number: int, week: date | None) -> DataFrame:
        version_columns = {"version": lit(number), "week_start": lit(week).cast("date")}
        version_columns["is_current"] = lit(number == len(labels))
        return (
            df.withColumns(version_columns)
            .select(*version_columns, *SNAPSHOT_COLUMNS)
            .drop(*MEASURES)
        )

    version_dfs = [tag_version(listings.limit(0), 0, None)]
    for number, (week, label) in enumerate(labels.items(), 1):
        if number <= len(reusable_versions):
            version_dfs.append(
                tag_version(
                    store.read(SNAPSHOT, schema, reusable_versions[number - 1]),
                    number,
                    week,
                )
            )
            continue
        snapshot = listings.filter(col("week_start") == week).drop("week_start")
        log.info(
            "the snapshot of %s holds %d listings",
            week,
            store.replace(SNAPSHOT, snapshot, label)["count"],
        )
        version_dfs.append(tag_version(store.read(SNAPSHOT, schema), number, week))
    return reduce(DataFrame.union, version_dfs)


def stored_table_changes(
    spark: SparkSession,
    data_dir: Source,
    name: str = SNAPSHOT,
    keys: Sequence[str] = ("link",),
    ignored: Sequence[str] = (),
    since: int = 1,
) -> DataFrame:
    """Return the rows added, removed or changed by each refresh of a stored table after version ``since``.

    A consumer at that version only needs these rows to catch up. The ``ignored`` columns are not compared.
    """
    store = open_store(spark, data_dir)
    versions = {
        version.number: version
        for version in store.versions(name)
        if version.number >= since
    }
    if since not in versions:
        raise LookupError(f"{name} has no version {since}")
    snapshots = {
        number: store.read(name, version=version).drop(*ignored)
        for number, version in versions.items()
    }
    return diff_versions(snapshots, keys)


def snapshot_version_changes(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Publish the weekly snapshots and return the listings added, removed or changed in each stored version.

    A listing that differs only in its record id and capture time is treated as unchanged.
    """
    store = open_store(spark, out).as_parquet()
    publish_snapshot_versions(spark, data_dir, store)
    schema = (
        read_table(spark, data_dir, "listing_records")
        .select(*SNAPSHOT_COLUMNS)
        .drop(*RECORD_ORDER)
        .schema
    )
    snapshots = {
        version.number: store.read(SNAPSHOT, schema, version)
        for version in store.versions(SNAPSHOT)
    }
    return diff_versions(
        snapshots or {0: create_small_dataframe(spark, [], schema)}, ["link"]
    )


# --- Listings over time


def _load_records_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    listing_records = read_table(spark, data_dir, "listing_records")
    return listing_records.filter(col("link").isNotNull())


def canonical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URL variant count, record count and first/last seen times per link, ignoring tracking suffixes."""
    # Duplicate records match in every column, so distinct counts can be summed across link variants.
    link_variants = (
        _load_records_with_links(spark, data_dir)
        .groupBy("link")
        .agg(
            count_distinct("record_id").alias("records"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )
    return link_variants.groupBy(canonical_link("link").alias("canonical_link")).agg(
        count("*").alias("spellings"),
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's distinct link count, per week and overall (``all``), using mergeable HLL sketches."""
    # Hash the link first, because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("link"), SKETCH_BITS)
    weekly_sketches = (
        _load_records_with_links(spark, data_dir)
        .groupBy("site", week_of("captured_at").alias("week"))
        .agg(count("*").alias("records"), sketch.alias("links"))
    )
    return (
        weekly_sketches.select(
            "*", explode(array(col("week").cast("string"), lit("all"))).alias("period")
        )
        .groupBy("site", "period")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("links")).alias("approx_links"),
        )
    )


def listing_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week listing additions, removals, price increases, price decreases and unchanged prices."""
    records = _load_records_with_links(spark, data_dir).filter(is_priced())
    weekly_prices = records.select(
        "link", week_of("captured_at").alias("week"), "price", *RECORD_ORDER
    )
    # Emit each weekly price twice: as ``now`` for its own week and as ``before`` for the next.
    stacked_prices = latest_per_key(
        weekly_prices, ["link", "week"], RECORD_ORDER
    ).select(
        "link",
        stack(
            lit(2), "week", "price", lit(None), col("week") + 7, lit(None), "price"
        ).alias("week_start", "now", "before"),
    )
    return (
        stacked_prices.groupBy("link", "week_start")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .groupBy("week_start")
        .agg(
            count_if(col("before").isNull()).alias("added"),
            count_if(col("now").isNull()).alias("removed"),
            count_if(col("now") > col("before")).alias("raised"),
            count_if(col("now") < col("before")).alias("lowered"),
            count_if(col("now") == col("before")).alias("unchanged"),
        )
        .filter(col("added") + col("raised") + col("lowered") + col("unchanged") > 0)
        .orderBy("week_start")
    )


# --- Incremental upsert of weekly deliveries


def _combine(rows: DataFrame) -> DataFrame:
    aggregated = rows.groupBy("link").agg(
        max_by(
            struct("record_id", "site", "title", "address", "price"),
            struct("last_seen", "record_id"),
        ).alias("newest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )
    return aggregated.select("link", "newest.*", "first_seen", "last_seen", "sightings")


def open_listing_table(store: Store) -> MergedTable:
    """Open the upsert target table. Its ``batches`` are identified by week start date and run id."""
    return MergedTable(store.spark, store.path(HISTORY), _SCHEMA, _combine)


def _batch_folder(store: Store, batch_id: str) -> str:
    week, run_id = batch_id.split("_")
    return store.path(f"{HISTORY}/records/{run_id}/delivery={week}")


def _sightings(records: DataFrame) -> DataFrame:
    """Map valid records to the table schema plus a ``delivery`` week. Duplicates always share the same delivery."""
    valid = records.filter(col("link").isNotNull()).filter(is_priced())
    normalized = valid.withColumns(
        {
            "address": fold_address("address"),
            "delivery": week_of("loaded_at").cast("string"),
        }
    )
    return normalized.select(
        "link",
        "record_id",
        "site",
        "title",
        "address",
        "price",
        col("captured_at").alias("first_seen"),
        col("captured_at").alias("last_seen"),
        lit(1).cast("long").alias("sightings"),
        "delivery",
    )


def _filter_unmerged(
    incoming: DataFrame, store: Store, table: MergedTable
) -> DataFrame:
    """Drop already merged records, reading only the ledger partitions for the incoming weeks."""
    weeks = (
        {row.delivery for row in incoming.select("delivery").distinct().collect()}
        if table.batches
        else ()
    )
    ledger_paths = [
        _batch_folder(store, batch_id)
        for batch_id in table.batches
        if batch_id.split("_")[0] in weeks
    ]
    if not ledger_paths:
        return incoming
    return incoming.join(
        store.spark.read.schema("record_id bigint").parquet(*ledger_paths),
        "record_id",
        "anti",
    )


def merge_deliveries(records: DataFrame, store: Store) -> None:
    """Upsert unmerged records into the listing table, one week at a time, oldest first."""
    table = open_listing_table(store)
    run_id = uuid.uuid4().hex
    new_records = _filter_unmerged(_sightings(records).distinct(), store, table)
    pending = ObservedMetrics(
        new_records.hint("rebalance", "delivery"), mondays=collect_set("delivery")
    )
    pending.rows.write.partitionBy("delivery").parquet(
        store.path(f"{HISTORY}/records/{run_id}")
    )
    for batch_id in (
        f"{week}_{run_id}" for week in sorted(pending.figures()["mondays"])
    ):
        table.merge(
            batch_id,
            _combine(
                store.spark.read.schema(_SCHEMA).parquet(_batch_folder(store, batch_id))
            ),
        )


def upsert_listing_snapshot(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Upsert each weekly delivery into the stored listing table, oldest first, and return the table.

    A delivery is the set of records loaded in one week. A late-arriving older record never overwrites a
    newer one, and no record is counted twice. Runs are therefore idempotent and resumable, a week may
    arrive in parts, and merged files may be kept in or removed from the input directory.
    """
    store = open_store(spark, out).as_parquet()
    files = list_files(spark, table_path(spark, data_dir, "listing_records"))
    if store.holds(_MERGED_FILES):
        files = files.join(
            store.read(_MERGED_FILES, files.schema), files.columns, "anti"
        )
    if new_files := files.collect():
        merge_deliveries(
            read_files(
                spark, data_dir, "listing_records", [file.path for file in new_files]
            ),
            store,
        )
        store.append(
            _MERGED_FILES,
            create_small_dataframe(spark, new_files, files.schema).coalesce(1),
        )
    return open_listing_table(store).read()
