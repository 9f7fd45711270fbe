"""The catalogue cleaning rules, each a DataFrame → DataFrame step.

The steps only filter and project, so the whole chain is one scan → filter → project stage with no
shuffle; Catalyst collapses the projections and pushes the ``types`` filter next to the scan.
Input columns keep their positions; new columns are appended in a fixed order.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfline.errors import TransformationError
from shelfline.functions.dates import parse_release_date
from shelfline.functions.lists import LIST_COLUMNS, split_list
from shelfline.functions.numbers import whole_number_or_fail
from shelfline.functions.prices import FREE_LABELS, is_free, parse_price
from shelfline.functions.reviews import parse_review
from shelfline.functions.text import MISSING_TOKENS, null_if_missing
from shelfline.sources.tables import REQUIRED_COLUMNS

log = logging.getLogger(__name__)

PRICE_COLUMNS = ["original_price", "discount_price"]
# Raw review column → prefix of its three parsed columns.
REVIEW_COLUMNS = {"recent_reviews": "recent", "all_reviews": "all"}
REVIEW_PARTS = ["summary", "count", "positive_pct"]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def missing_tokens_to_null(df: DataFrame, columns: list[str] | None = None,
                           tokens: list[str] | None = None) -> DataFrame:
    """Every text field equal to a missing-value token becomes NULL."""
    cols = columns if columns is not None else text_columns(df)
    return df.withColumns({c: null_if_missing(F.col(f"`{c}`"), tokens or MISSING_TOKENS) for c in cols})


def drop_untyped(df: DataFrame) -> DataFrame:
    """Drop records whose ``types`` is NULL; any other text, blanks included, stays."""
    return df.where(F.col("types").isNotNull())


def normalize_prices(df: DataFrame, columns: list[str] | None = None,
                     free_labels: list[str] | None = None) -> DataFrame:
    """Dollar amounts and free labels → DOUBLE in each price column."""
    return df.withColumns({c: parse_price(F.col(c), free_labels or FREE_LABELS)
                           for c in (columns or PRICE_COLUMNS)})


def flag_free(df: DataFrame, price_column: str = "original_price") -> DataFrame:
    """``is_free``: the parsed price equals zero; false otherwise, never NULL."""
    return df.withColumn("is_free", is_free(F.col(price_column)))


def expand_reviews(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Parse each review column once and expand it into three prefixed columns."""
    cols = columns or REVIEW_COLUMNS
    parsed = df.withColumns({f"_{prefix}_review": parse_review(F.col(c)) for c, prefix in cols.items()})
    out = parsed.withColumns({
        f"{prefix}_review_{part}": F.col(f"_{prefix}_review")[part]
        for prefix in cols.values() for part in REVIEW_PARTS
    })
    return out.drop(*[f"_{prefix}_review" for prefix in cols.values()])


def drop_raw_reviews(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    return df.drop(*(columns or REVIEW_COLUMNS))


def parse_release_dates(df: DataFrame, column: str = "release_date") -> DataFrame:
    return df.withColumn(column, parse_release_date(F.col(column)))


def split_list_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return df.withColumns({c: split_list(F.col(c)) for c in (columns or LIST_COLUMNS)})


def whole_achievements(df: DataFrame, column: str = "achievements") -> DataFrame:
    """Nullable BIGINT; a value that is not whole fails the job when the column is computed."""
    return df.withColumn(column, whole_number_or_fail(F.col(column), column))


def fill_mature_content(df: DataFrame, column: str = "mature_content") -> DataFrame:
    return df.withColumn(column, F.coalesce(F.col(column), F.lit("")))


def check_required_columns(df: DataFrame, required: list[str] | None = None) -> None:
    missing = [c for c in (required or REQUIRED_COLUMNS) if c not in df.columns]
    if missing:
        raise TransformationError(f"required columns are absent: {', '.join(missing)}")


def require_rows(df: DataFrame, stage: str, error: type[Exception] = TransformationError) -> None:
    """Refuse an empty table before any work is done (one ``LIMIT 1`` probe)."""
    if df.isEmpty():
        raise error(f"{stage}: the input table is empty")


def cleaning_counts(observation_name: str = "cleaning") -> tuple[Observation, list[Column]]:
    """An observation that counts rows read and rows without a type during the next action."""
    obs = Observation(observation_name)
    metrics = [F.count(F.lit(1)).alias("rows_in"),
               F.count_if(F.col("types").isNull()).alias("rows_dropped")]
    return obs, metrics


def clean_steps(df: DataFrame) -> DataFrame:
    """The cleaning chain after missing-token handling: filter, then typed projections."""
    return (df.transform(drop_untyped)
              .transform(normalize_prices)
              .transform(flag_free)
              .transform(expand_reviews)
              .transform(drop_raw_reviews)
              .transform(parse_release_dates)
              .transform(split_list_columns)
              .transform(whole_achievements)
              .transform(fill_mature_content))


def clean_catalog(df: DataFrame, check_empty: bool = True,
                  observation: Observation | None = None) -> DataFrame:
    """Raw catalogue records → typed clean rows.

    Fails with ``TransformationError`` on missing required columns, on an empty input and on an
    input in which no record has a type (nothing would be left to clean). The input DataFrame is
    not modified. When ``observation`` is given, ``rows_in`` and ``rows_dropped`` are recorded
    during the first action on the result.
    """
    check_required_columns(df)
    tokens_null = missing_tokens_to_null(df)
    if check_empty:
        require_rows(df, "transform")
        if drop_untyped(tokens_null).isEmpty():
            raise TransformationError("transform: no record has a type")
    if observation is not None:
        _, metrics = cleaning_counts()
        tokens_null = tokens_null.observe(observation, *metrics)
    return clean_steps(tokens_null)
