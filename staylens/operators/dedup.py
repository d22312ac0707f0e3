"""One row per listing id."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_A_TASK = 1_000_000


def latest_per_id(listings: DataFrame, key: str | list[str] = "id", order_col: str = "last_scraped") -> DataFrame:
    """Collapse exact copies and keep the latest ``last_scraped`` row of each id.

    "Latest" compares the parsed scrape dates (text that is not a date
    counts as oldest).  Of rows of one id that differ but share a scrape day,
    one with a positive price wins, then the lowest price, then the lowest
    yearly availability (the fields a re-scrape changes), then a hash of the
    whole row, so the choice depends only on row content, never on file or
    partition order.

    The pick is an aggregation (``min_by`` over the whole row), so each task
    reduces its rows of an id to one before the shuffle: an id repeated in
    a large share of the rows costs no single task more than its own part.
    """
    from staylens.functions.text import parse_iso_date, parse_price
    cols = listings.columns
    ties = [F.col("availability_365")] if "availability_365" in cols else []
    if "price" in cols:
        price = parse_price("price")
        ties = [F.coalesce(price > 0, F.lit(False)) == F.lit(False), price, *ties]
    newest_first = F.coalesce(-F.unix_date(parse_iso_date(order_col)), F.lit(2 ** 31 - 1))
    order = F.struct(newest_first.alias("_d"), *[c.alias(f"_t{i}") for i, c in enumerate(ties)], row_hash(listings).alias("_h"))
    picked = listings.groupBy(key).agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in cols]), order).alias("_row"))
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def _hashed_columns(df: DataFrame) -> list[Column]:
    """Every column and which of them are null; Spark's hashes alone skip nulls."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return [F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols]), *cols]


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of every column of the row, nulls and their places included."""
    return F.xxhash64(*_hashed_columns(df))


def drop_exact_copies(df: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``df`` with identical rows counted once.

    Whole rows are compared by two independent hashes (96 bits) computed
    where the rows are read, so the shuffle carries only the kept columns
    and the hashes rather than wide text such as review comments; a false
    match needs two different rows with equal kept columns to collide in
    both hashes.
    """
    cols = _hashed_columns(df)
    keyed = df.select(*keep, F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"))
    return keyed.distinct().drop("_h1", "_h2")


def drop_exact_copies_of_texts(df: DataFrame, keep: list[str]) -> DataFrame:
    """As :func:`drop_exact_copies`, for kept columns with long texts.

    Rows are not gathered by text where they are read, as one file may hold
    more text than a task's memory.  There only copies within a batch are
    dropped, so that a row repeated everywhere stays cheap to send; the others
    meet in tasks whose number grows with the rows.
    """
    def first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.select(["_h1", "_h2"]).to_pandas()
            yield batch.filter(pa.array(~hashes.duplicated().to_numpy()))

    cols = _hashed_columns(df)
    keyed = df.select(*keep, F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"))
    return (keyed.mapInArrow(first_of_each, keyed.schema).repartition(1 + df.count() // _ROWS_A_TASK, "_h1")
            .distinct().drop("_h1", "_h2"))
