"""Row-level cleaning of accepted feed rows.

Each step is a ``DataFrame -> DataFrame`` function driven by the feed spec,
works on batch and streaming frames, and leaves other columns untouched:

* :func:`require_fields`  drop rows lacking a required field (empty strings pass);
* :func:`fill_defaults`   replace NULL (and only NULL) by the feed's defaults;
* :func:`normalize_case`  upper/lower-case the feed's case-normalised fields;
* :func:`trim_text`       strip U+0020 spaces from both ends of text fields;
* :func:`add_derived`     append derived columns (sales ``amount``);
* :func:`stamp_ingest`    add ``ingest_ts`` from one clock per run;
* :func:`clean_rows`      all of the above in that order, without dedup.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions import clock_column, lower_case, strip_spaces, upper_case
from feedline.spec import FeedSpec


def require_fields(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-NULL; '' and blanks count as present."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.where(cond)


def fill_defaults(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Replace NULL by the feed's default value.  NaN, zero and negative values stay."""
    if not spec.defaults:
        return df
    cols = {}
    for name, value in spec.defaults.items():
        dtype = df.schema[name].dataType
        cols[name] = F.coalesce(F.col(name), F.lit(value).cast(dtype))
    return df.withColumns(cols)


def normalize_case(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Upper- or lower-case the feed's normalised fields; nothing is trimmed."""
    cols = {c: upper_case(c) for c in spec.upper}
    cols.update({c: lower_case(c) for c in spec.lower})
    return df.withColumns(cols) if cols else df


def trim_text(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Strip leading and trailing U+0020 spaces of the feed's text fields."""
    cols = {c: strip_spaces(c) for c in spec.trim_spaces}
    return df.withColumns(cols) if cols else df


def add_derived(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Append the feed's derived columns, computed after defaults."""
    for name, build in spec.derived:
        df = df.withColumn(name, build())
    return df


def line_amount(df: DataFrame) -> DataFrame:
    """Sales amount: price * quantity as a double; unrounded, sign kept."""
    return df.withColumn("amount", (F.col("price") * F.col("quantity")).cast("double"))


def stamp_ingest(df: DataFrame, clock: datetime | str | None = None) -> DataFrame:
    """Add ``ingest_ts``: one instant for the whole run (or micro-batch when
    ``clock`` is None).  It is never used to order rows."""
    return df.withColumn("ingest_ts", clock_column(clock))


def clean_rows(df: DataFrame, spec: FeedSpec, clock: datetime | str | None = None) -> DataFrame:
    """Required fields, defaults, normalisation, derived columns and ingest time.

    Extra columns of the input (arrival metadata) are kept after the clean
    columns, so dedup can order by them.
    """
    extra = [c for c in df.columns if c not in spec.fields]
    out = require_fields(df, spec.required)
    out = fill_defaults(out, spec)
    out = trim_text(out, spec)
    out = normalize_case(out, spec)
    out = add_derived(out, spec)
    out = stamp_ingest(out, clock)
    return out.select(*spec.clean_columns, *extra)
