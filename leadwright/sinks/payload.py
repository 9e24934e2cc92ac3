"""Serialise leads into JSON array chunks for delivery.

Accounts are dealt evenly over ``ceil(n / chunk_rows)`` chunks, so rows of one
account share a chunk and no chunk is empty or much larger than another. Each row becomes a
JSON object with every field present (explicit nulls), timestamps as
``YYYY-MM-DDTHH:MM:SS.sssZ`` and counts as integers; objects inside a chunk
follow delivery order. Everything runs as Spark aggregates; nothing is
collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from ..functions.columns import iso_utc
from ..functions.ordering import with_position
from ..plans.lead_views import delivery_order
from ..schemas import LEAD_COLUMNS

PAYLOAD_SCHEMA = "chunk_no int, row_count bigint, payload string"


def json_ready(df: DataFrame, columns: list[str] = LEAD_COLUMNS):
    """A struct of ``columns`` with timestamps formatted as ISO-8601 UTC strings."""
    fields = []
    for f in df.select(*columns).schema.fields:
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            fields.append(iso_utc(f.name).alias(f.name))
        else:
            fields.append(F.col(f.name))
    return F.struct(*fields)


def chunk_count(n_rows: int, chunk_rows: int) -> int:
    if chunk_rows <= 0:
        raise ValueError("chunk_rows must be positive")
    return math.ceil(n_rows / chunk_rows)


def lead_payload(
    leads: DataFrame, chunk_rows: int = 10_000, by: str | None = None
) -> DataFrame:
    """One row per chunk: (chunk_no, row_count, payload), plus ``by`` when given.

    With ``by`` (for example a run index) each group gets its own chunks, so
    several runs can be serialised in one job. With fewer accounts than chunks
    there is one chunk per account. ``leads`` are read three times, so pass
    rows that are written already.
    """
    spark = leads.sparkSession
    keys = [by] if by else []
    sizes = leads.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts"))
    counts = [row for row in sizes.collect() if row["rows"]]  # one row per group
    if not counts:
        return spark.createDataFrame([], f"{by} int, {PAYLOAD_SCHEMA}" if by else PAYLOAD_SCHEMA)
    order_first = [F.col(key).asc() for key in keys]
    # Accounts numbered within their group, dealt evenly over the group's chunks.
    plan, before = [], 0
    for row in sorted(counts, key=lambda row: row[by] if by else 0):
        chunks = min(chunk_count(row["rows"], chunk_rows), row["accounts"])
        plan.append((row[by] if by else 0, before, row["accounts"], chunks))
        before += row["accounts"]
    planned = spark.createDataFrame(plan, "plan_key int, first_account bigint, accounts bigint, chunks bigint")
    accounts = with_position(leads.select(*keys, "account_id").distinct(), [*order_first, F.col("account_id")], "account_no")
    rank = F.col("account_no") - 1 - F.col("first_account")
    chunk_of = accounts.join(
        F.broadcast(planned), (F.col(by) if by else F.lit(0)) == F.col("plan_key")
    ).select(*keys, "account_id", F.floor(rank * F.col("chunks") / F.col("accounts")).cast("int").alias("chunk_no"))
    ordered = with_position(leads.join(chunk_of, [*keys, "account_id"]), order_first + delivery_order(), "position")
    rows = ordered.select(
        *keys,
        "chunk_no",
        "position",
        F.to_json(json_ready(ordered), {"ignoreNullFields": "false"}).alias("json"),
    )
    return (
        rows.groupBy(*keys, "chunk_no")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array_sort(F.collect_list(F.struct("position", "json"))).alias("items"),
        )
        .select(
            *keys,
            "chunk_no",
            "row_count",
            F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["json"]), ","), F.lit("]")).alias(
                "payload"
            ),
        )
    )
