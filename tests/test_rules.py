from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfline.operators.rules import tag_association_rules

# Made up for the tests: repeated tags, a null tag, no tags and a missing list.
BASKETS = [["a", "b", "c"], ["c", "b", "a", "a"], ["a", "b"], ["a", "d", None], ["é", "Z", "a"], ["b", "c", "d"],
           ["d", None], ["rare"], [], None]


def tag_lists(spark, baskets):
    return spark.createDataFrame([(b,) for b in baskets], "popular_tags array<string>")


def brute_force(baskets, min_support, min_confidence, max_antecedent):
    sets = [frozenset(b) for b in baskets if b is not None]
    found = {}

    def share(tags):
        return sum(tags <= s for s in sets) / len(sets)

    for size in range(2, max_antecedent + 2):
        for both in {frozenset(c) for s in sets for c in combinations(s, size)}:
            for y in both:
                x = both - {y}
                confidence = share(both) / share(x)
                if share(both) >= min_support and confidence >= min_confidence:
                    in_order = tuple(sorted(x, key=lambda t: (t is None, t or "")))
                    found[in_order, y] = pytest.approx((share(both), confidence, confidence / share({y})))
    return found


@pytest.mark.parametrize("limits", [(0.02, 0.5, 2), (0.2, 0.3, 2), (0.2, 0.7, 1), (0.0, 0.0, 3)])
def test_rules_equal_brute_force(spark, limits):
    rules = tag_association_rules(tag_lists(spark, BASKETS), *limits).collect()
    found = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in rules}
    assert len(found) == len(rules) > 0
    assert found == brute_force(BASKETS, *limits)


@pytest.mark.parametrize("baskets", [[], [None], [[]], [["a"]]])
def test_no_rules_without_two_tags(spark, baskets):
    assert tag_association_rules(tag_lists(spark, baskets)).collect() == []


def test_listings_are_prepared_once(spark):
    """The rules need the listings several times, but the work before their shuffle is done once."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counted(tags):
        read.add(1)
        return tags

    rows = tag_lists(spark, BASKETS * 3).withColumn("listing", F.monotonically_increasing_id() % 7)
    listings = rows.select("listing", counted("popular_tags").alias("tags")).groupBy("listing").agg(
        F.max("tags").alias("popular_tags"))
    tag_association_rules(listings).collect()
    assert read.value == len(BASKETS) * 3
