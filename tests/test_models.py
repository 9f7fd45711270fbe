"""Model jobs on made-up listings whose price and review summary depend on their tags."""

import random

from pyspark.sql import functions as F

from shelfline.operators.models import fair_price, listing_segments, review_summary_predictions

TAGS = ["FPS", "Indie", "RPG", "Puzzle", "Casual", "Strategy", "Horror", "Racing"]
SCHEMA = ("listing_kind string, listing_id long, popular_tags array<string>, genre array<string>, "
          "game_details array<string>, languages array<string>, original_price double, is_free boolean, "
          "all_review_summary string, all_review_positive_pct long, all_review_count long")


def made_up_listings(spark, n=1500, seed=11):
    """Made-up catalogue: RPG and Strategy cost more; Horror and Puzzle review better."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        tags = rnd.sample(TAGS, 3)
        price = 5.0 + 40.0 * ("RPG" in tags) + 20.0 * ("Strategy" in tags) + rnd.random() * 3
        good = ("Horror" in tags) or ("Puzzle" in tags)
        summary = "Very Positive" if good else "Mixed"
        rows.append(("app", i, tags, tags[:1], ["Single-player"], ["English"], price, False, summary,
                     90 if good else 50, 100))
    return spark.createDataFrame(rows, SCHEMA)


def test_fair_price_beats_mean_on_held_out_rows(spark):
    data = made_up_listings(spark)
    scored = fair_price(data).where("held_out")
    stats = scored.agg(F.avg(F.col("residual") ** 2).alias("mse"),
                       F.variance(F.log1p("original_price")).alias("var")).first()
    assert stats.mse < 0.2 * stats["var"]


def test_review_summary_classifier_held_out_accuracy(spark):
    data = made_up_listings(spark)
    pred = review_summary_predictions(data).where("held_out")
    acc = pred.select(F.avg((F.col("known_summary") == F.col("predicted_summary")).cast("double"))).first()[0]
    assert acc > 0.9


def test_segments_cover_every_listing(spark):
    data = made_up_listings(spark, n=300)
    seg = listing_segments(data, k=4)
    assert seg.count() == 300
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
