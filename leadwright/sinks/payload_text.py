"""The exact JSON text of each lead, for receivers that compare text.

``to_json`` writes amounts as doubles, with exponents where they are long, and
control characters with upper-case hex digits. Here amounts are exact decimals
without exponent or trailing zeros and every escape is fixed, so equal leads give
equal bytes. All of it is built from column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, TimestampNTZType

from ..functions.columns import iso_utc
from ..functions.ordering import with_position
from ..plans.lead_views import delivery_order

# Characters with a short escape of their own; other control characters get \u00xx.
SHORT_ESCAPES = {'"': '\\"', "\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}
ESCAPES = SHORT_ESCAPES | {chr(code): f"\\u{code:04x}" for code in range(32) if chr(code) not in SHORT_ESCAPES}


def json_string(text: Column) -> Column:
    """``text`` in quotes. Only texts that need escapes go through the replacements."""
    escaped = reduce(
        lambda done, escape: F.replace(done, F.lit(escape[0]), F.lit(escape[1])),
        ESCAPES.items(),
        F.replace(text, F.lit("\\"), F.lit("\\\\")),
    )
    return F.concat(F.lit('"'), F.when(F.rlike(text, F.lit('[\\x00-\\x1f"\\\\]')), escaped).otherwise(text), F.lit('"'))


def json_decimal(amount: Column) -> Column:
    """A decimal with decimals as plain text: 60, 0.25, -1.000001."""
    return F.rtrim(F.rtrim(amount.cast("string"), F.lit("0")), F.lit("."))


def with_json(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Add ``name``: a JSON object of ``columns``, in order and without white space; NULL is null."""
    fields = rows.select(*columns).schema.fields
    strings = [f.name for f in fields if isinstance(f.dataType, StringType)]
    members = []
    for place, field in enumerate(fields):
        if isinstance(field.dataType, StringType):
            value = F.col("_quoted")[strings.index(field.name)]
        elif isinstance(field.dataType, TimestampNTZType):
            value = F.concat(F.lit('"'), iso_utc(field.name), F.lit('"'))
        elif isinstance(field.dataType, DecimalType):
            value = json_decimal(F.col(field.name))
        else:
            value = F.col(field.name).cast("string")
        members.append(F.concat(F.lit(f'{"," if place else ""}"{field.name}":'), F.coalesce(value, F.lit("null"))))
    # One array of all strings keeps the escapes from being generated for every column.
    quoted = rows.withColumn("_quoted", F.transform(F.array(*strings), json_string))
    return quoted.withColumn(name, F.concat(F.lit("{"), *members, F.lit("}"))).drop("_quoted")


def lead_payload_text(leads: DataFrame) -> DataFrame:
    """(position, lead_json) per lead row, in delivery order.

    ``leads`` should hold exact credits (see ``exact_credits``). The batch is
    the texts in order, joined by commas, in brackets.
    """
    ordered = with_position(leads, delivery_order(), "position")
    return with_json(ordered, leads.columns, "lead_json").select("position", "lead_json")
