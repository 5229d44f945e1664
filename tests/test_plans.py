"""Tests for query plan properties that affect job scalability."""

import re

import pytest

from marketsift.cli import find_jobs
from marketsift.operators import cards
from marketsift.sites import aggregator, listing
from marketsift.sources.schemas import SCHEMAS
from tests.support import page_jobs

JOBS = find_jobs()


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return (
        lambda job: JOBS[job](session, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_deduplication_uses_predicate_pushdown_and_partial_aggregation(plan_of):
    plan = plan_of("consolidated_rent_report")
    assert "GreaterThan(price,1000.0)" in plan and "title" not in plan
    assert "partial_max_by" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "job", ["normalize_product_offers", "read_catalog_documents", "unit_price_outliers"]
)
def test_cleaning_uses_no_python_udf_or_shuffle(plan_of, job):
    assert not re.search("Python|Arrow|Exchange", plan_of(job))


def test_json_documents_are_parsed_once(plan_of):
    assert plan_of("catalog_cleaning_counts").count("parseJson") == 1


def test_seven_shops_share_one_scan(plan_of):
    plan = plan_of("shop_unit_prices_from_pages")
    assert plan.count("FileScan") == plan.count("MapInArrow") == 1
    assert "In(site, [shop_a" in plan


@pytest.mark.parametrize(
    "job", ["extract_classified_listings", "extract_portal_listings"]
)
def test_details_are_parsed_once_and_joined_to_checkpointed_cards(plan_of, job):
    plan = plan_of(job)
    assert plan.count("MapInArrow") == 1 and "result_pages" not in plan
    # The only broadcast is the size-checked list of capture IDs to parse.
    assert re.findall(r"Broadcast\w+Join \[?([a-z_]*)|Cartesian", plan) == ["detail_id"]


@pytest.fixture
def parsed(monkeypatch):
    """Record the page DataFrames that jobs pass to the Python parser."""
    page_dfs, original_parse = [], cards._parse
    monkeypatch.setattr(
        cards,
        "_parse",
        lambda df, *args: page_dfs.append(df) or original_parse(df, *args),
    )
    return page_dfs


def test_parses_only_latest_capture_per_linked_listing(spark, sample_dir, parsed):
    JOBS["extract_portal_listings"](spark, sample_dir)
    links = {record["link"] for record in page_jobs.extract_portal_listings(sample_dir)}
    latest_ids = [
        spec["detail_id"]
        for spec in page_jobs.portal_spec_sheets(sample_dir)
        if spec["url"] in links
    ]
    assert sorted(page.detail_id for page in parsed[1].collect()) == sorted(latest_ids)


def test_snapshot_parses_each_page_table_once_and_drops_card_text(
    spark, sample_dir, parsed
):
    JOBS["rental_snapshot_from_pages"](spark, sample_dir)
    assert ["page_id" in df.columns for df in parsed] == [True, False]
    sites = [aggregator.LISTINGS]
    result_pages_df = spark.read.schema(SCHEMAS["result_pages"]).parquet(
        f"{sample_dir}/result_pages.parquet"
    )
    staged = listing.stage_cards(listing.parse_pages(result_pages_df, sites), sites)
    assert staged.size and "text" not in staged.rows.schema.simpleString()


def test_market_comparison_does_not_reparse_raw_offers(plan_of):
    assert not re.search("raw_products|regexp", plan_of("compare_markets"))
