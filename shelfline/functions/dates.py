"""Release dates written like ``May 12, 2016``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import WHITESPACE_RUN

# Three-letter month, day of one or two digits, comma, four-digit year (after folding whitespace).
DATE_SHAPE = r"^[A-Za-z]{3} \d{1,2}, \d{4}\z"
DATE_FORMAT = "MMM d, yyyy"
# Earliest and latest calendar days representable as nanosecond timestamps.
FIRST_DAY = "1677-09-22"
LAST_DAY = "2262-04-11"


def parse_release_date(c: Column) -> Column:
    """TIMESTAMP_NTZ at midnight, or NULL for anything that is not a real date in range."""
    folded = F.regexp_replace(c, WHITESPACE_RUN, " ")
    day = F.when(folded.rlike(DATE_SHAPE), F.try_to_date(folded, DATE_FORMAT))
    in_range = day.between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    return F.when(in_range, day).cast("timestamp_ntz")


def is_invalid_date(c: Column) -> Column:
    """True for a present date text that does not parse."""
    return c.isNotNull() & parse_release_date(c).isNull()


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one wall-clock time to another, whatever the session's time zone is."""
    gap = end - start
    return (F.extract(F.lit("DAY"), gap) * 86400 + F.extract(F.lit("HOUR"), gap) * 3600
            + F.extract(F.lit("MINUTE"), gap) * 60 + F.extract(F.lit("SECOND"), gap))
