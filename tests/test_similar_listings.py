"""The top-k similarity join against a comparison of all pairs."""

import random

import pyarrow as pa
import pytest

from shelfline.operators import similar
from shelfline.operators.similar import similar_listings
from shelfline.plans import catalog_jobs as jobs


def all_pairs(rows, k):
    sets = {(r.listing_kind, r.listing_id): {("t", x) for x in r.popular_tags or []} | {("g", x) for x in r.genre or []}
            for r in rows}
    out = set()
    for key, items in sets.items():
        near = sorted((-len(items & other) / len(items | other), o) for o, other in sets.items()
                      if o != key and items & other)
        out |= {(*key, i + 1, *o, round(-s, 12)) for i, (s, o) in enumerate(near[:k])}
    return out


def rows_of(df):
    rows = [(r.listing_kind, r.listing_id, r.rank, r.similar_kind, r.similar_id, round(r.similarity, 12))
            for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_current_listings(spark, sf01):
    latest = jobs.latest(spark, sf01, "popular_tags", "genre")
    assert rows_of(jobs.similar_listings(spark, sf01)) == all_pairs(latest.collect(), 10)


@pytest.mark.parametrize("k", [1, 4])
def test_copies_ties_and_missing_items(spark, k):
    rnd = random.Random(5)
    # Made-up listings: a third share one set, one tag has a genre's text, some have no items at all.
    rows = [("app", i, ["Action", "Indie"], ["Indie"]) for i in range(30)]
    rows += [(rnd.choice(["app", "sub"]), 100 + i, rnd.sample("abcdefgh", rnd.randrange(6)), rnd.choices("abc", k=2))
             for i in range(50)]
    rows += [("app", 200, [], []), ("bundle", 201, None, None), ("sub", 202, ["alone"], []), ("sub", 203, [], ["Indie"])]
    latest = spark.createDataFrame(rows, "listing_kind string, listing_id long, popular_tags array<string>, genre array<string>")
    assert rows_of(similar_listings(latest, k)) == all_pairs(latest.collect(), k)


def test_no_listings(spark):
    latest = spark.createDataFrame([], "listing_kind string, listing_id long, popular_tags array<string>, genre array<string>")
    assert similar_listings(latest).count() == 0


def test_sets_compared_in_several_tiles(monkeypatch):
    """Made-up sets, many of them equally near, in tiles that end between ties."""
    monkeypatch.setattr(similar, "TILE", 7)
    rnd = random.Random(3)
    sets = [sorted(rnd.sample(range(1, 12), rnd.randrange(1, 7))) for _ in range(60)]

    def side(ids):
        rows = [{"listing_kind": "app", "listing_id": i, "items": sets[i]} for i in ids]
        return similar.Sets([pa.RecordBatch.from_pylist(rows)])

    own, others = range(0, 60, 2), range(20, 60)
    found = [(own[a], others[b], round(s, 12)) for a, b, s in zip(*similar.nearest_sets(side(own), side(others), 3), strict=True)]
    expected = []
    for i in own:
        near = [(-len(set(sets[i]) & set(sets[j])) / len(set(sets[i]) | set(sets[j])), j) for j in others]
        expected += [(i, j, round(-s, 12)) for s, j in sorted(near)[:3] if s]
    assert found == expected
