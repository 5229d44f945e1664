"""Tests that a site falls back to its last good listings when a delivery fails the audit. Faults are synthetic."""

from datetime import datetime, timedelta
from itertools import count

import pytest

from marketsift import Store
from marketsift.operators.auditing import AuditThresholds
from marketsift.plans.rentals.audits import (
    AUDIT_REPORT,
    audit_listing_deliveries,
    refresh_audited_snapshot,
)
from marketsift.plans.rentals.listings import SNAPSHOT
from marketsift.sources.store import NothingToStore
from marketsift.statements import get_sql_by_job
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

AUDIT_STATEMENT = get_sql_by_job()["audit_listing_deliveries"]
RECORD_IDS = count()


def week_start(week):
    return datetime(2026, 3, 2) + timedelta(weeks=week)


def delivery(site, week, size=8, **overrides):
    defaults = dict(
        site=site,
        captured_at=week_start(week),
        loaded_at=week_start(week),
        title="Flat",
        price=400_000.0,
        bedrooms=2,
    )
    return [
        defaults | dict(record_id=next(RECORD_IDS), link=f"{site}/{index}") | overrides
        for index in range(size)
    ]


def expected_served_records(folder):
    """Return the latest validly priced record per link from the deliveries currently served, per the audit SQL."""
    latest_audits = {
        row["site"]: row
        for row in sorted(
            run_sql(folder, AUDIT_STATEMENT), key=lambda row: row["week_start"]
        )
    }
    latest_by_link = {}
    for record in sorted(
        read_table_rows(folder, "listing_records"),
        key=lambda row: (row.captured_at, row.record_id),
    ):
        week = record.loaded_at.date() - timedelta(record.loaded_at.weekday())
        if (record.price or 0) > 1000 and latest_audits[record.site][
            "served_week"
        ] == week:
            weeks_held = latest_audits[record.site]["weeks_held"]
            latest_by_link[record.link] = dict(
                record_id=record.record_id, served_week=week, weeks_held=weeks_held
            )
    return latest_by_link.values()


def test_audit_detects_faults_using_served_delivery_as_baseline(spark, tmp_path):
    weeks = [
        (delivery("portal", 0), None, 0, 0),
        (delivery("portal", 1, size=3) * 5, "shrunk", 1, 0),
        (delivery("portal", 2, size=4), None, 0, 2),
        (delivery("portal", 3, price=0.0), "silent", 1, 2),
        (delivery("portal", 4, bedrooms=0), "emptied", 2, 2),
        (delivery("portal", 5, price=600_000.0), None, 0, 5),
        (delivery("portal", 6, price=6000.0), "drifted", 1, 5),
        (delivery("portal", 7, price=6000.0), "drifted", 2, 5),
        (delivery("portal", 8, price=6000.0), "drifted", 0, 8),
        (delivery("portal", 9, price=6000.0), None, 0, 9),
    ]
    folder = write_tables(
        tmp_path,
        listing_records=[record for records, *_ in weeks for record in records],
    )
    audit = audit_listing_deliveries(spark, folder)
    expected = [
        (fault, weeks_held, week_start(served_week).date())
        for _, fault, weeks_held, served_week in weeks
    ]
    assert audit.select("fault", "weeks_held", "served_week").collect() == expected
    assert_same_rows(audit, run_sql(folder, AUDIT_STATEMENT))


def test_failing_site_falls_back_to_last_good_listings_until_stale(
    spark, tmp_path, reported
):
    valid_records = [
        record for week in range(4) for record in delivery("classifieds", week)
    ]
    portal_records = delivery("portal", 2) + delivery("portal", 3, size=1)
    folder = write_tables(
        tmp_path,
        listing_records=valid_records + portal_records + delivery("aggregator", 0),
    )
    store = Store(spark, f"{tmp_path}/out")
    snapshot = refresh_audited_snapshot(spark, folder, store)
    assert sorted(
        snapshot.groupBy("site", "served_week", "weeks_held").count().collect()
    ) == [
        ("classifieds", week_start(3).date(), 0, 8),
        ("portal", week_start(2).date(), 1, 8),
    ]
    assert (
        "the delivery of portal is shrunk; its listings of 2026-03-16 stay"
        in reported.text
    )
    assert_same_rows(store.read(AUDIT_REPORT), run_sql(folder, AUDIT_STATEMENT))

    assert (
        refresh_audited_snapshot(spark, folder, store, {"least_size": 0}).count() == 9
    )
    with pytest.raises(NothingToStore):
        refresh_audited_snapshot(
            spark,
            write_tables(tmp_path / "none", listing_records=[]),
            store,
            fail_if_empty=True,
        )
    assert (snapshot.count(), store.read(SNAPSHOT).count()) == (16, 9)


def test_snapshot_contains_served_deliveries(spark, data_dir):
    snapshot = refresh_audited_snapshot(spark, data_dir)
    assert_same_rows(
        snapshot.select("record_id", "served_week", "weeks_held"),
        expected_served_records(data_dir),
    )


@pytest.mark.parametrize(
    "limits", [{"least_size": 2}, {"most_drift": 0.5}, {"most_held": -1}]
)
def test_rejects_invalid_thresholds(limits):
    with pytest.raises(ValueError, match="least_size"):
        AuditThresholds(**limits)
