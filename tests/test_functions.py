"""Column expressions against hand-worked vectors (inputs go straight to the expression)."""

import math

import pytest
from pyspark.sql import functions as F

from shelfline.functions.dates import is_invalid_date, parse_release_date, seconds_between
from shelfline.functions.keys import listing_id, listing_kind
from shelfline.functions.lists import split_list
from shelfline.functions.numbers import is_not_whole, whole_number
from shelfline.functions.prices import is_free, is_price_reject, parse_price
from shelfline.functions.reviews import is_review_reject, parse_review
from shelfline.functions.text import null_if_missing, strip

PRICES = [
    (None, None, False, False), ("", None, False, False), ("$19.99", 19.99, False, False),
    ("\t$1,299.00 ", 1299.0, False, False), ("$1,2,3", 123.0, False, False),
    ("$0.00", 0.0, True, False), ("$-0", -0.0, True, False), ("FREE", 0.0, True, False),
    (" Free To Play ", 0.0, True, False), ("Play for Free!", 0.0, True, False),
    ("Play for Free", None, False, False), ("Free Demo", None, False, False),
    ("19.99", None, False, False), ("€5", None, False, False), ("-$5", None, False, False),
    ("$-5", -5.0, False, False), ("$ 5", 5.0, False, False), ("$.5", 0.5, False, False),
    ("$1e3", 1000.0, False, False), ("$1_000", 1000.0, False, False),
    ("$inf", math.inf, False, False), ("$nan", None, False, False), ("$", None, False, True),
    ("$5d", None, False, True), ("$0x1p3", None, False, True), ("$1__0", None, False, True),
    ("$9.99 USD", None, False, True),
]

REVIEWS = [
    (None, (None, None, None), False),
    ("Very Positive,(42,550),- 92% of the 42,550 user reviews", ("Very Positive", 42550, 92), False),
    ("  Mixed ,(10),- 100% now, 40% before", ("Mixed", 10, 100), False),
    ("Mixed,(10),- 45.5% of them", ("Mixed", 10, 5), False),
    ("Mixed,(10),- 250%", ("Mixed", 10, 250), False),
    ("Mixed,(3,000,000,000)0%", ("Mixed", 3000000000, 0), False),
    ("Mixed,(10),-\r50%", ("Mixed", 10, 50), False),
    ("Mixed,(10),-\n50%", (None, None, None), True),
    ("Mixed, (10),- 50%", (None, None, None), True),
    ("Mixed,(10)", (None, None, None), True),
    ("Mixed,(,),- 50%", (None, None, None), True),
    ("1 user review,- Need more user reviews", ("Insufficient reviews", 1, None), False),
    ("7 user reviews,-Need more", ("Insufficient reviews", 7, None), False),
    ("7 user reviews,- Need more", ("Insufficient reviews", 7, None), False),
    ("7 user reviews,- need more", (None, None, None), True),
    ("1,000 user reviews,- Need more", (None, None, None), True),
    (" ", (None, None, None), True),
]

DATES = [
    (None, None, False), ("May 12, 2016", "2016-05-12", False), ("Jan 5, 2019", "2019-01-05", False),
    ("Jan 05, 2019", "2019-01-05", False), ("jAN  5,\t2019", "2019-01-05", False),
    ("Feb 29, 2020", "2020-02-29", False), ("Feb 29, 2019", None, True),
    ("January 5, 2019", None, True), ("Jan 5,2019", None, True), (" Jan 5, 2019", None, True),
    ("Jan 5, 2019 ", None, True), ("Jan 5, 19", None, True), ("Jan 2019", None, True),
    ("2019-01-05", None, True), ("Coming soon", None, True), ("Sep 21, 1677", None, True),
    ("Sep 22, 1677", "1677-09-22", False), ("Apr 11, 2262", "2262-04-11", False),
    ("Apr 12, 2262", None, True),
]

LISTS = [
    (None, []), ("", []), (" , ,", []), ("Action", ["Action"]), ("b, a,,b,", ["b", "a", "b"]),
    ("\tCo-op ,Free to Play\n", ["Co-op", "Free to Play"]), ("Warfare 40,000", ["Warfare 40", "000"]),
]

INTEGERS = [(None, None, False), ("54", 54, False), ("54.0", 54, False), ("-3", -3, False),
            ("1e2", 100, False), ("1.5", None, True), ("many", None, True), ("1e30", None, True)]


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_prices(spark):
    df = one_column(spark, [p[0] for p in PRICES])
    parsed = parse_price(F.col("v"))
    rows = df.select("v", parsed.alias("p"), is_free(parsed).alias("free"),
                     is_price_reject(F.col("v")).alias("reject")).collect()
    for (raw, price, free, reject), row in zip(PRICES, rows):
        assert row.v == raw
        assert row.p == price, raw
        if price == 0.0:
            assert math.copysign(1, row.p) == math.copysign(1, price), raw
        assert row.free is free, raw
        assert row.reject is reject, raw


def test_reviews(spark):
    df = one_column(spark, [r[0] for r in REVIEWS])
    rows = df.select(parse_review(F.col("v")).alias("r"), is_review_reject(F.col("v")).alias("bad")).collect()
    for (raw, expected, reject), row in zip(REVIEWS, rows):
        assert (tuple(row.r) if row.r else (None, None, None)) == expected, raw
        assert bool(row.bad) is reject, raw


def test_dates(spark):
    df = one_column(spark, [d[0] for d in DATES])
    rows = df.select(parse_release_date(F.col("v")).alias("d"), is_invalid_date(F.col("v")).alias("bad")).collect()
    for (raw, expected, invalid), row in zip(DATES, rows):
        assert (row.d.date().isoformat() if row.d else None) == expected, raw
        assert bool(row.bad) is invalid, raw


def test_lists(spark):
    rows = one_column(spark, [v for v, _ in LISTS]).select(split_list(F.col("v")).alias("l")).collect()
    assert [r.l for r in rows] == [e for _, e in LISTS]


def test_whole_numbers(spark):
    rows = one_column(spark, [v for v, _, _ in INTEGERS]).select(
        whole_number(F.col("v")).alias("n"), is_not_whole(F.col("v")).alias("bad")).collect()
    for (raw, n, bad), row in zip(INTEGERS, rows):
        assert row.n == n, raw
        assert bool(row.bad) is bad, raw


def test_missing_tokens_exact_and_strip(spark):
    df = one_column(spark, ["NA", " NA", "NONE", "null", "ok", None, " x "])
    rows = df.select(null_if_missing(F.col("v")).alias("m"), strip(F.col("v")).alias("s")).collect()
    assert [r.m for r in rows] == [None, " NA", "NONE", None, "ok", None, " x "]
    assert rows[-1].s == "x"


def test_listing_key(spark):
    urls = ["https://store.example.test/app/10/Slug/", "http://store.example.test/app/10?snr=1",
            "https://store.example.test/bundle/7/", "https://store.example.test/APP/10/",
            "https://store.example.test/sub/99999999999999999999/", None]
    rows = one_column(spark, urls).select(listing_kind(F.col("v")).alias("k"), listing_id(F.col("v")).alias("i")).collect()
    assert [(r.k, r.i) for r in rows] == [("app", 10), ("app", 10), ("bundle", 7), (None, None),
                                           (None, None), (None, None)]


@pytest.mark.parametrize("value", ["1.5", "many"])
def test_whole_number_failure_raises(spark, value):
    from shelfline.functions.numbers import whole_number_or_fail
    with pytest.raises(Exception, match="not a whole number"):
        one_column(spark, [value]).select(whole_number_or_fail(F.col("v"))).collect()


def test_long_fractions_are_not_whole(spark):
    texts = ["54", "54.0", "1.0000000000000000001", "1.5", "5.4e1", "-3.", "."]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number(F.col("t"))).collect()
    assert [r[0] for r in got] == [54, 54, None, None, 54, -3, None]


def test_seconds_between_ignores_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    gap = spark.sql("SELECT timestamp_ntz'2026-03-08 00:30:00' AS a, timestamp_ntz'2026-03-08 03:30:00.5' AS b").select(
        seconds_between(F.col("a"), F.col("b"))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert float(gap) == 10800.5
