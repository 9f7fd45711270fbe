"""Data-quality figures of the cleaning job, returned as DataFrames instead of log lines.

Every figure reuses the expressions of the cleaning rules, so reports and cleaning cannot drift.
Per-column reports unpivot with one ``explode`` of a small array per row and filter before the
shuffle; per-export reports aggregate records first and join the small result to the exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import is_invalid_date
from shelfline.functions.numbers import is_not_whole
from shelfline.functions.prices import NUMBER, is_price_reject
from shelfline.functions.reviews import is_review_reject
from shelfline.functions.text import MISSING_TOKENS, is_missing_token
from shelfline.operators.cleaning import (PRICE_COLUMNS, REVIEW_COLUMNS, clean_steps,
                                          drop_untyped, missing_tokens_to_null)
from shelfline.sources.tables import RAW_TEXT_COLUMNS

# Pass-through columns that no cleaning rule types.
PASS_THROUGH_COLUMNS = ["url", "name", "desc_snippet", "developer", "publisher", "game_description",
                        "minimum_requirements", "recommended_requirements"]
# Text spellings that a CSV reader takes for booleans.
BOOLEAN_WORDS = ["True", "False", "true", "false", "TRUE", "FALSE"]
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def kept_records(raw: DataFrame) -> DataFrame:
    """Records after missing-token handling that survive ``drop_untyped``."""
    return drop_untyped(missing_tokens_to_null(raw, [c for c in RAW_TEXT_COLUMNS if c in raw.columns]))


def dropped_count(raw: DataFrame) -> DataFrame:
    untyped = F.col("types").isNull() | is_missing_token(F.col("types"))
    return (raw.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(untyped).alias("rows_dropped"))
               .withColumn("rows_kept", F.col("rows_in") - F.col("rows_dropped")))


def invalid_date_count(kept: DataFrame) -> DataFrame:
    return kept.agg(F.count_if(F.col("release_date").isNotNull()).alias("present"),
                    F.count_if(is_invalid_date(F.col("release_date"))).alias("invalid"))


def _unpivot_flagged(kept: DataFrame, columns: list[str], flag, label: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias(label), F.col(c).alias("raw_value"),
                               flag(F.col(c)).alias("_hit")) for c in columns])
    return (kept.select("export_id", "line_no", F.inline(cells))
                .where("_hit").drop("_hit"))


def price_rejects(kept: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per price that starts with ``$`` but is not a number."""
    return _unpivot_flagged(kept, columns or PRICE_COLUMNS, is_price_reject, "price_column")


def review_rejects(kept: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per present review text that fits neither review pattern."""
    return _unpivot_flagged(kept, columns or list(REVIEW_COLUMNS), is_review_reject, "review_column")


def missing_token_census(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Occurrences of each missing-value token per raw column (table NULLs are not tokens)."""
    columns = columns or RAW_TEXT_COLUMNS
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in columns])
    return (raw.select(F.inline(cells)).where(F.col("token").isin(MISSING_TOKENS))
               .groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("n")))


def column_null_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per raw column: table NULLs, missing tokens and distinct real values.

    Distinct values are counted on a SHA-256 digest of the text, so long descriptions are not
    shuffled whole; collisions are astronomically unlikely.
    """
    columns = columns or RAW_TEXT_COLUMNS
    total = raw.select(F.count(F.lit(1))).scalar()
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])
    per_cell = raw.select(F.inline(cells))
    is_token = F.col("v").isin(MISSING_TOKENS)
    counts = per_cell.groupBy("column_name").agg(
        F.count_if(F.col("v").isNull()).alias("null_fields"),
        F.count_if(is_token).alias("token_fields"))
    distinct = (per_cell.where(F.col("v").isNotNull() & ~is_token)
                .select("column_name", F.sha2(F.col("v"), 256).alias("digest")).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    names = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(counts, "column_name", "left").join(distinct, "column_name", "left")
                 .select("column_name", F.lit(total).cast("bigint").alias("rows"),
                         F.coalesce("null_fields", F.lit(0)).cast("bigint").alias("null_fields"),
                         F.coalesce("token_fields", F.lit(0)).cast("bigint").alias("token_fields"),
                         F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def infer_types(tokens_null: DataFrame, columns: list[str] | None = None, keys: list[str] | None = None) -> DataFrame:
    """The type a CSV reader would give each pass-through column: bigint, double, boolean or string.

    With ``keys``, each group of records is judged on its own.
    """
    columns = columns or PASS_THROUGH_COLUMNS
    aggs = []
    for c in columns:
        v = F.col(f"`{c}`")
        as_int = v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()
        aggs += [F.count(v).alias(f"{c}__n"),
                 F.count_if(v.isNotNull() & ~as_int).alias(f"{c}__not_int"),
                 F.count_if(v.isNotNull() & ~v.rlike(NUMBER)).alias(f"{c}__not_num"),
                 F.count_if(v.isNotNull() & ~v.isin(BOOLEAN_WORDS)).alias(f"{c}__not_bool")]
    keys = keys or []
    wide = tokens_null.groupBy(*keys).agg(*aggs)

    def about(c: str) -> Column:
        counted = lambda part: F.col(f"`{c}__{part}`")
        kind = (F.when(counted("n") == 0, "string").when(counted("not_int") == 0, "bigint")
                .when(counted("not_num") == 0, "double").when(counted("not_bool") == 0, "boolean").otherwise("string"))
        return F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"), counted("n").cast("bigint").alias("non_null"))
    rows = F.array(*map(about, columns))
    return wide.select(*keys, F.inline(rows))


def date_shape(c: Column) -> Column:
    """Digits → '9', ASCII letters → 'a'; everything else kept."""
    return F.translate(F.translate(c, DIGITS, "9" * len(DIGITS)), LETTERS, "a" * len(LETTERS))


def date_failure_shapes(kept: DataFrame) -> DataFrame:
    bad = kept.where(is_invalid_date(F.col("release_date"))).select("release_date")
    return (bad.groupBy(date_shape(F.col("release_date")).alias("shape"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("release_date").alias("example")))


def export_quality_report(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Per export: rows read, dropped and kept, unparsable dates, price and review rejects."""
    t = missing_tokens_to_null(raw, [c for c in RAW_TEXT_COLUMNS if c in raw.columns])
    kept = F.col("types").isNotNull()
    n_price = sum((is_price_reject(F.col(c)).cast("int") for c in PRICE_COLUMNS), F.lit(0))
    n_review = sum((is_review_reject(F.col(c)).cast("int") for c in REVIEW_COLUMNS), F.lit(0))
    per_export = t.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~kept).alias("rows_dropped"),
        F.count_if(kept & is_invalid_date(F.col("release_date"))).alias("invalid_release_dates"),
        F.sum(F.when(kept, n_price).otherwise(0)).alias("price_rejects"),
        F.sum(F.when(kept, n_review).otherwise(0)).alias("review_rejects"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (exports.select("export_id", "file_name", "exported_at")
                   .join(per_export, "export_id", "left")
                   .select("export_id", "file_name", "exported_at", z("rows_in"), z("rows_dropped"),
                           (F.coalesce("rows_in", F.lit(0)) - F.coalesce("rows_dropped", F.lit(0)))
                           .cast("bigint").alias("rows_out"),
                           z("invalid_release_dates"), z("price_rejects"), z("review_rejects")))


# Reason codes of a quarantined record, in sorted order.
QUARANTINE_REASONS = ["achievements", "all_reviews", "discount_price", "original_price",
                      "recent_reviews", "release_date"]


def quarantine_reasons() -> Column:
    checks = {
        "achievements": is_not_whole(F.col("achievements")),
        "all_reviews": is_review_reject(F.col("all_reviews")),
        "discount_price": is_price_reject(F.col("discount_price")),
        "original_price": is_price_reject(F.col("original_price")),
        "recent_reviews": is_review_reject(F.col("recent_reviews")),
        "release_date": is_invalid_date(F.col("release_date")),
    }
    flags = [F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows of records without problems, raw records with their reason codes).

    Records with a non-whole ``achievements`` go to quarantine, so the clean side never fails.
    """
    tagged = kept_records(raw).withColumn("reasons", quarantine_reasons())
    clean = clean_steps(tagged.where(F.size("reasons") == 0).drop("reasons"))
    quarantine = tagged.where(F.size("reasons") > 0)
    return clean, quarantine
