"""Revenue per event hour and currency, kept current from the sales stream.

The stream remembers the latest arrival of every transaction.  When a
transaction is new or has changed, it appends what the transaction adds to its
hour and currency, and takes back what it had added before.  Totals are the
sum of these changes.  Nothing has a time limit: a sale counts however late it
comes, so the state grows with the number of transactions.  Transactions are
remembered in groups by hash, so that a whole group is compared at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedline.functions import floor_hour, strip_spaces, upper_case
from feedline.operators.parse import parse_records, route_valid
from feedline.operators.quality import clean_rows
from feedline.spec import SALES

CHANGES = "hour long, currency string, units long, amount double, sign int"
_PLACE = ["arrival", "partition", "offset"]
_VALUE = ["hour", "currency", "units", "amount"]
#: Groups of transactions.  A trigger writes the groups anew that its records fall into.
GROUPS = 4096


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False).replace_schema_metadata()
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the latest arrivals of a group's transactions change."""
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
    latest = None if held is None else held.assign(new=False)
    for batch in batches:
        arrived = batch[["transaction_id", *_PLACE, *_VALUE]].assign(new=True)
        both = arrived if latest is None else pd.concat([latest, arrived], ignore_index=True)
        latest = both.sort_values(_PLACE, ascending=False, kind="stable").drop_duplicates("transaction_id")
    if latest is None or not latest["new"].any():
        return
    state.update((_packed(latest.drop(columns="new")),))
    changed = latest[latest["new"]].assign(sign=1)
    if held is not None:
        before = held[held["transaction_id"].isin(changed["transaction_id"])].assign(sign=-1)
        changed = pd.concat([changed, before], ignore_index=True).drop_duplicates(["transaction_id", *_VALUE], keep=False)
    if len(changed):
        yield changed[[*_VALUE, "sign"]]


def revenue_changes(records: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Changes of the totals, from a stream of sales records; append them to a table.

    ``groups`` must stay the same for one checkpoint.  Small triggers on very
    many transactions run faster with more groups.
    """
    sales = clean_rows(route_valid(parse_records(records, SALES), SALES), SALES)
    narrow = sales.select(
        "transaction_id", F.unix_micros("arrival_ts").alias("arrival"), "partition", "offset",
        F.unix_seconds(floor_hour("timestamp")).alias("hour"), upper_case(strip_spaces("currency")).alias("currency"),
        F.col("quantity").cast("long").alias("units"), "amount",
    )
    grouped = narrow.withColumn("group", F.pmod(F.xxhash64("transaction_id"), F.lit(groups))).groupBy("group")
    return grouped.applyInPandasWithState(_changes, CHANGES, "latest binary", "append", GroupStateTimeout.NoTimeout)


def revenue_by_hour(changes: DataFrame) -> DataFrame:
    """``hour, currency, sales, units, revenue`` as of the changes so far.

    Equal amounts cancel before anything is summed up, so amounts that were
    taken back leave no rounding error behind.
    """
    left = changes.groupBy("hour", "currency", "units", "amount").agg(F.sum("sign").alias("n")).where("n != 0")
    return left.groupBy("hour", "currency").agg(
        F.sum("n").alias("sales"), F.sum(F.col("units") * F.col("n")).alias("units"), F.sum(F.col("amount") * F.col("n")).alias("revenue")
    ).select(F.timestamp_seconds("hour").alias("hour"), "currency", "sales", "units", "revenue")
