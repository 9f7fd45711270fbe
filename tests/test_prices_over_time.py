"""Sales of a listing and prices in two stores, on rows worked by hand and against plain Python."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from shelfline.operators.history import sale_periods
from shelfline.operators.names import compare_store_prices
from shelfline.plans import catalog_jobs as jobs
from tests.conftest import data_root


def discounted(o, d):
    return o is not None and d is not None and math.isfinite(o) and math.isfinite(d) and o > 0 and d < o


def test_sales_of_one_listing(spark):
    # Made-up prices by crawl: a sale that deepens across a crawl without a price, a normal price, a sale that lasts.
    prices = [(10.0, None), (10.0, 8.0), (None, 5.0), (10.0, 5.0), (10.0, 10.0), (20.0, 5.0)]
    day = datetime(2026, 1, 1)
    rows = [("app", 1, i, day + timedelta(days=i), o, d) for i, (o, d) in enumerate(prices)]
    obs = spark.createDataFrame(rows, "listing_kind string, listing_id long, export_id long, exported_at timestamp_ntz, "
                                      "original_price double, discount_price double")
    got = sorted(tuple(r)[2:] for r in sale_periods(obs).collect())
    assert got == [(1, day + timedelta(days=1), day + timedelta(days=3), day + timedelta(days=4), 2, 5.0, 50.0),
                   (2, day + timedelta(days=5), day + timedelta(days=5), None, 1, 5.0, 75.0)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sales_of_the_catalogue(spark, name):
    folder = os.path.join(data_root(), name)
    seen = defaultdict(list)
    for r in jobs.observations(spark, folder, "original_price", "discount_price").collect():
        if r.original_price is not None:
            seen[r.listing_kind, r.listing_id].append((r.exported_at, r.export_id, r.original_price, r.discount_price))
    expected = set()
    for key, crawls in seen.items():
        crawls.sort(key=lambda c: c[:2])
        runs, open_run = [], None
        for i, (at, _, o, d) in enumerate(crawls):
            if not discounted(o, d):
                open_run = None
                continue
            if open_run is None:
                open_run = []
                runs.append(open_run)
            open_run.append((at, d, crawls[i + 1][0] if i + 1 < len(crawls) else None))
        expected |= {(*key, n + 1, run[0][0], run[-1][0], run[-1][2], len(run), min(d for _, d, _ in run)) for n, run in enumerate(runs)}
    got = [tuple(r)[:8] for r in jobs.sale_periods(spark, folder).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_cheaper_store(spark):
    schema = "listing_kind string, listing_id long, name string, original_price double, discount_price double"
    # Made-up listings: names differ in case and signs; negative and missing prices don't count.
    store = spark.createDataFrame([("app", 1, "Half Moon!", 10.0, 4.0), ("app", 2, "HALF-MOON", 3.0, None), ("app", 3, "Free", 0.0, None),
                                   ("sub", 4, "Half Moon", 1.0, None), ("app", 5, "Lost", None, 2.0), ("app", 6, "!!", 1.0, None),
                                   ("app", 7, "Deal", 9.0, -1.0), ("app", 8, None, 1.0, None)], schema)
    market = spark.createDataFrame([("app", 9, "half moon", 5.0, 2.0), ("app", 8, "free", 0.0, 0.0), ("app", 7, "lost", 1.0, None),
                                    ("app", 6, "??", 1.0, None), ("app", 5, "deal", 10.0, None), ("app", 4, None, 1.0, None)], schema)
    assert sorted(map(tuple, compare_store_prices(store, market).collect())) == [
        ("app", "deal", 1, 1, 9.0, 10.0, "store"), ("app", "free", 1, 1, 0.0, 0.0, "same"), ("app", "halfmoon", 2, 1, 3.0, 2.0, "market")]


def test_both_stores_share_games(spark, sf01):
    rows = jobs.compare_store_prices(spark, sf01).collect()
    assert rows and len({(r.listing_kind, r.norm_name) for r in rows}) == len(rows)
