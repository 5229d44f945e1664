"""Refresh the listing snapshot with data quality checks, so that a broken collector cannot corrupt it.

An unaudited refresh publishes whatever was delivered, so a site that blocks its collector for a week drops out of the
snapshot. This module audits each site's weekly delivery first and falls back to its last accepted delivery on failure.
"""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from marketsift.functions.text import week_of
from marketsift.operators.auditing import (
    AuditThresholds,
    audit_deliveries,
    delivery_key,
    compute_delivery_metrics,
)
from marketsift.operators.merging import latest_per_key, lookup_join
from marketsift.plans.rentals.listings import (
    RECORD_ORDER,
    SNAPSHOT_COLUMNS,
    latest_listings,
    replace_snapshot,
)
from marketsift.sources.store import Destination, open_store
from marketsift.sources.tables import read_table
from marketsift.workspace import run_concurrently, stage_as_table

log = logging.getLogger(__name__)

AUDIT_REPORT = "reports/delivery_audit"

# Upper bound on the size of one (site, week) entry in a join's hash table.
_DELIVERY_BYTES = 256

# Maximum number of sites with rejected deliveries to log. The stored report lists all of them.
_MAX_LOGGED_SITES = 100


class _AuditResult(NamedTuple):
    listings: DataFrame
    verdicts: DataFrame
    last_week: date | None


def _audit(records: DataFrame, thresholds: AuditThresholds) -> _AuditResult:
    weekly_df = records.select(
        *SNAPSHOT_COLUMNS, week_of("loaded_at").alias("week_start")
    ).dropna(subset="week_start")
    deduped_df = latest_listings(weekly_df, per=("site", "week_start"))
    stage_listings = partial(
        stage_as_table,
        deduped_df.select(*SNAPSHOT_COLUMNS, delivery_key("site", "week_start")),
    )
    weeks, staged = run_concurrently(
        records.sparkSession,
        [weekly_df.select("week_start").distinct().collect, stage_listings],
    )
    week_starts = [row.week_start for row in weeks]
    completeness_checks = [
        col("title") != "",
        col("address") != "",
        col("area_m2") > 0,
        col("bedrooms") > 0,
    ]
    verdicts = audit_deliveries(
        compute_delivery_metrics(staged.rows, "price", completeness_checks),
        week_starts,
        thresholds,
    ).select(
        col("source").alias("site"),
        col("period").alias("week_start"),
        zeroifnull("own.size").alias("listings"),
        col("own.median").alias("median_price"),
        "fault",
        col("held").alias("weeks_held"),
        col("served.period").alias("served_week"),
    )
    return _AuditResult(staged.rows, verdicts, max(week_starts, default=None))


def audit_listing_deliveries(
    spark: SparkSession, data_dir: str, limits: Mapping[str, float] | None = None
) -> DataFrame:
    """Validate each site's weekly delivery against its last accepted one to detect a blocked or broken collector.

    A delivery is a site's latest validly priced record per link among those loaded in one week. Its ``fault`` is
    ``silent`` if it has no records, ``shrunk`` if it has too few, ``drifted`` if the median price shifts too far, and
    ``emptied`` if the fill rate of title, address, area or bedrooms drops. ``served_week`` identifies the delivery
    served for the site after the audit. ``limits`` overrides the defaults in ``auditing.AuditThresholds``.
    """
    audit_result = _audit(
        read_table(spark, data_dir, "listing_records"), AuditThresholds(**limits or {})
    )
    return audit_result.verdicts.orderBy("site", "week_start")


def refresh_audited_snapshot(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    limits: Mapping[str, float] | None = None,
    fail_if_empty: bool = False,
) -> DataFrame:
    """Publish a snapshot of each site's latest delivery that passes the audit, and write the audit report.

    Each listing includes its source week (``served_week``) and how many weeks its site has been stale (``weeks_held``).
    Links are deduplicated across sites, keeping the latest record. If no site has an accepted delivery, the snapshot
    is left unchanged.
    """
    store = open_store(spark, out)
    audit_result = _audit(
        read_table(spark, data_dir, "listing_records"), AuditThresholds(**limits or {})
    )
    verdicts = stage_as_table(audit_result.verdicts)
    store.export(AUDIT_REPORT, verdicts.rows)
    latest_verdicts = verdicts.rows.filter(
        col("week_start") == lit(audit_result.last_week)
    ).dropna(subset="served_week")
    for row in latest_verdicts.filter(col("weeks_held") > 0).take(_MAX_LOGGED_SITES):
        log.warning(
            "the delivery of %s is %s; its listings of %s stay",
            row.site,
            row.fault,
            row.served_week,
        )

    accepted_df = latest_verdicts.select(
        delivery_key("site", "served_week"), "served_week", "weeks_held"
    )
    listings = lookup_join(
        audit_result.listings,
        accepted_df,
        "delivery",
        "inner",
        verdicts.size * _DELIVERY_BYTES,
    ).drop("delivery")
    snapshot = latest_per_key(listings, ["link"], RECORD_ORDER)
    return replace_snapshot(store, snapshot, not accepted_df.isEmpty(), fail_if_empty)
