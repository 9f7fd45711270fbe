"""Character spans found in texts: kinds, offsets in code points, digests and masking."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: One array of these per document; ``rank`` is the place of the kind in its operator's list.
SPANS = "array<struct<rank:int,kind:string,start:int,end:int>>"


def as_text(column: str) -> Column:
    """An id as text, for tasks that use pandas: there, a null would turn whole numbers beside it into floats."""
    return F.col(column).cast("string").alias(column)


def in_text_order(spans: Column) -> Column:
    """Spans by start, then by kind."""
    by = F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    return F.sort_array(by)


def in_kind_order(spans: Column) -> Column:
    """Spans by kind, then by start."""
    by = F.transform(spans, lambda s: F.struct(s["rank"], s["start"], s["end"], s["kind"]))
    return F.sort_array(by)


def joined(ordered: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


@F.pandas_udf(StringType())
def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts with every span replaced by its kind in brackets; overlapping spans are replaced as one."""
    out = []
    for text, found in zip(texts, spans, strict=True):
        if text is None or found is None or not len(found):
            out.append(text)
            continue
        parts, at = [], 0
        for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= at:
                parts += [text[at : s["start"]], f"[{s['kind'].upper()}]"]
            at = max(at, s["end"])
        out.append("".join([*parts, text[at:]]))
    return pd.Series(out)
