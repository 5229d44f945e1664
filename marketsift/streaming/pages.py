"""Incrementally update the listing snapshot from stored pages, parsing each page at most once.

Two narrow tables cache the parsed data: the cards from every result page, and the features from every detail page
that a card has needed so far. They are stored separately because either side may arrive first. This lets a late or
newer detail page enrich previously parsed cards, and lets a new card match a page that was previously unreferenced.
"""

import logging
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from marketsift.plans.rentals.listings import RENTAL_SITES, refresh_snapshot_from_cards
from marketsift.sites.listing import (
    join_cards_with_details,
    findings_of,
    extract_valid_cards,
    find_linked_captures,
    parse_pages,
    parse_captures,
)
from marketsift.sources.merged_table import MergedTable
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import (
    FILES_PER_BATCH,
    read_files,
    read_stream,
    read_table,
    repartition_pages,
)
from marketsift.streaming.jobs import build_merge_writer, run_stream
from marketsift.workspace import StagedDataFrame, stage_as_table

log = logging.getLogger(__name__)

CARDS = "rental_cards"
DETAIL_FEATURES = "detail_findings"

# The key includes the site because a detail page is parsed with the rules of the site that links to it.
_CAPTURE_KEY = ["detail_id", "site"]


def _extract_cards(pages: DataFrame) -> DataFrame:
    return extract_valid_cards(
        parse_pages(repartition_pages(pages), RENTAL_SITES), RENTAL_SITES
    )


def _append_only_table(store: Store, name: str, like: DataFrame) -> MergedTable:
    return MergedTable(store.spark, store.path(name), like.schema, lambda df: df)


def _update_cards(store: Store, data_dir: str, files_per_batch: int) -> StagedDataFrame:
    """Parse new result pages and return all cards extracted so far."""
    table = _append_only_table(
        store,
        CARDS,
        _extract_cards(read_files(store.spark, data_dir, "result_pages", [])),
    )
    pages = read_stream(store.spark, data_dir, "result_pages", files_per_batch)
    run_stream(
        build_merge_writer(table, pages, _extract_cards), store, CARDS, every=None
    )
    cards = table.read()
    return StagedDataFrame(cards, {"count": cards.count()})


def _update_detail_features(store: Store, data_dir: str, cards: DataFrame) -> DataFrame:
    """Return features for the currently linked captures, reading HTML only from files with an unparsed one."""
    spark = store.spark
    pages = read_table(store.spark, data_dir, "detail_pages")
    table = _append_only_table(store, DETAIL_FEATURES, findings_of(pages, RENTAL_SITES))
    linked_captures = stage_as_table(
        find_linked_captures(cards, pages, RENTAL_SITES).dropna()
    )
    pending_captures = stage_as_table(
        linked_captures.rows.join(table.read(), _CAPTURE_KEY, "anti")
    )
    log.info(
        "%d of %d linked detail pages are still to be parsed",
        pending_captures.size,
        linked_captures.size,
    )
    if pending_captures.size:
        source_files_df = pages.select("detail_id", "_metadata.file_path").join(
            pending_captures.rows, "detail_id", "semi"
        )
        files = [
            unquote(file)
            for (file,) in source_files_df.select("file_path").distinct().collect()
        ]
        parsed_df = parse_captures(
            pending_captures.rows,
            read_files(spark, data_dir, "detail_pages", files),
            RENTAL_SITES,
        )
        # Store a row even for pages that yield no features, so they are not parsed again.
        table.merge(
            uuid.uuid4().hex,
            pending_captures.rows.join(parsed_df, _CAPTURE_KEY, "left"),
        )
    return (
        table.read()
        .dropna(subset="url")
        .join(linked_captures.rows, _CAPTURE_KEY, "semi")
    )


def stream_snapshot_from_pages(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    files_per_batch: int = FILES_PER_BATCH,
    fail_if_empty: bool = False,
) -> DataFrame:
    """Parse only the pages added since the last run, and publish a snapshot covering all pages so far.

    The result matches ``rental_snapshot_from_pages``, regardless of arrival order or where a previous run
    stopped. Pages are never reparsed, so use a new ``out`` after changing a site's parsing rules.
    """
    store = open_store(spark, out)
    cards = _update_cards(store, data_dir, files_per_batch)
    records = join_cards_with_details(
        cards, _update_detail_features(store, data_dir, cards.rows), RENTAL_SITES
    )
    return refresh_snapshot_from_cards(records, store, fail_if_empty)
