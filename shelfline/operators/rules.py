"""Tag association rules, from counts of the small tag sets that listings share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tag_association_rules(latest: DataFrame, min_support: float = 0.02, min_confidence: float = 0.5,
                          max_antecedent: int = 2) -> DataFrame:
    """Rules ``X → y`` with |X| ≤ ``max_antecedent`` over the distinct tags of every listing.

    A set can only be frequent if each of its tags is. So the frequent tags are found first and
    numbered from 1; then every listing's sets of up to ``max_antecedent + 1`` of them are counted.
    """
    listings = latest.select("popular_tags").where(F.col("popular_tags").isNotNull())
    # One pass counts tags and listings: also a listing without tags has one row that is its first.
    is_first = F.coalesce("place", F.lit(0)) == 0
    counted = (listings.select(F.posexplode_outer(F.array_distinct("popular_tags")).alias("place", "tag"))
                       .groupBy("tag").agg(F.count("place").alias("listings"), F.count_if(is_first).alias("firsts")))
    is_frequent = F.col("listings") >= F.ceil(F.lit(min_support) * F.col("total"))
    # The window covers one row per tag. `total` is read after the filter, so that it shares the shuffle of `frequent`.
    tags = counted.withColumn("total", F.sum("firsts").over(Window.partitionBy())).where(is_frequent)
    total = tags.select(F.max("total")).scalar()
    # Each tag stands in an array of its own, since collect_list leaves out nulls. Sorting fixes the numbers.
    frequent = F.broadcast(tags.select(F.array_sort(F.collect_list(F.array("tag"))).alias("frequent")))

    numbers = F.transform("popular_tags", lambda tag: F.array_position("frequent", F.array(tag)))
    numbered = listings.crossJoin(frequent).select(numbers.alias("numbers"))
    sets = count_sets(numbered, max_antecedent + 1).where(F.col("listings") >= F.ceil(F.lit(min_support) * total))

    # Each set is split into x and y. With y = 0, x is the whole set, so that row has the listings of x itself.
    splits = (sets.select("number_set", "listings", F.explode(F.array_append("number_set", F.lit(0))).alias("y"))
                  .select(F.array_remove("number_set", F.col("y")).alias("x"), "y", "listings"))
    with_x = F.max(F.when(F.col("y") == 0, F.col("listings"))).over(Window.partitionBy("x"))
    with_y = F.max(F.when(F.size("x") == 0, F.col("listings"))).over(Window.partitionBy("y"))
    rules = (splits.withColumn("confidence", F.col("listings") / with_x).where(F.col("y") > 0)
                   .withColumn("lift", F.col("confidence") / (with_y / total))
                   .where((F.size("x") > 0) & (F.col("confidence") >= min_confidence)))

    def tag(number: Column) -> Column:
        return F.element_at("frequent", number.cast("int"))[0]

    return rules.crossJoin(frequent).select(
        F.array_sort(F.transform("x", tag)).alias("antecedent"), tag(F.col("y")).alias("consequent"),
        (F.col("listings") / total).alias("support"), "confidence", "lift")


def count_sets(rows: DataFrame, largest: int) -> DataFrame:
    """For each set of up to ``largest`` positive ``numbers``, how many rows hold all of them."""
    left = F.array_sort(F.array_distinct(F.array_append("numbers", F.lit(0))))
    sets, chosen = rows.select(left.alias("left")), []
    for i in range(largest):
        # Only smaller numbers can follow, so a row gives each set once. After 0, nothing more is chosen.
        sets = (sets.select(*chosen, "left", F.posexplode("left").alias("at", f"number_{i}"))
                    .withColumn("left", F.slice("left", F.lit(1), F.greatest("at", F.lit(1)))).drop("at"))
        chosen.append(f"number_{i}")
    return (sets.groupBy(*chosen).agg(F.count(F.lit(1)).alias("listings"))
                .select(F.array_remove(F.array(*chosen), 0).alias("number_set"), "listings"))
