"""Test that estimates and samples stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from marketsift.plans.products.reports import (
    approx_shop_price_percentiles,
    sample_products,
)
from marketsift.plans.rentals.listings import approx_distinct_listings
from tests.support.tables import read_table_rows


def test_approx_distinct_listings_is_within_five_percent(spark, data_dir):
    links_by_group = defaultdict(list)
    for record in read_table_rows(data_dir, "listing_records"):
        if record.link is not None:
            week_start = record.captured_at.date() - timedelta(
                days=record.captured_at.weekday()
            )
            links_by_group[record.site, str(week_start)].append(record.link)
            links_by_group[record.site, "all"].append(record.link)
    estimates = approx_distinct_listings(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(links)) for key, links in links_by_group.items()
    )
    for site, period, _, estimate in estimates:
        distinct_count = len(set(links_by_group[site, period]))
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_samples_half_of_each_shop_without_replacement(spark, data_dir):
    offers = {
        (o.offer_id, o.shop, o.sku, o.price_text, o.currency)
        for o in read_table_rows(data_dir, "raw_products")
    }
    sample = sample_products(spark, data_dir).collect()
    assert len(set(sample)) == len(sample) and set(sample) <= offers
    sample_counts = Counter(row.shop for row in sample)
    for shop, offer_count in Counter(offer[1] for offer in offers).items():
        assert abs(sample_counts[shop] - offer_count / 2) <= 2 * math.sqrt(offer_count)
