"""Invoice lines delivered as CSV text, one record to a row, with unreadable records set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]

#: A field: quoted, with quotes inside doubled, or plain. Nothing is tried twice, so long fields are no burden.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
_RECORD = rf"\A(?:{_FIELD},){{{len(FIELDS) - 1}}}{_FIELD}\z"
_OPEN_QUOTE = rf'\A(?:{_FIELD},)*"(?:[^"]++|"")*+\z'
_WHOLE = r"\A\s*(?:-?[0-9]+)?\s*\z"
_DECIMAL = r"\A\s*(?:-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))?\s*\z"


def _plain(field: Column) -> Column:
    """The field's text without its quotes; an empty one is null."""
    unquoted = F.regexp_replace(F.regexp_replace(field, r'(?s)\A"((?:[^"]++|"")*+)"', "$1"), '""', '"')
    text = F.when(field.startswith('"'), unquoted).otherwise(field)
    return F.when(text != "", text)


def parse_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` with the fields as columns of text and ``reason``: why a record can't be read, or null.

    Repeated headers are left out. A record that can't be read has no fields.
    """
    record = F.coalesce(F.col(record_col), F.lit(""))
    rows = records.where(record != ",".join(FIELDS)).withColumn("_fields", F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), F.lit(1)))
    parsed = rows.withColumns({name: _plain(F.get("_fields", F.lit(i))) for i, name in enumerate(FIELDS)}).drop("_fields")
    reason = (
        F.when(record.rlike(_OPEN_QUOTE), "a quote stays open")
        .when(~record.rlike(_RECORD), f"not {len(FIELDS)} fields")
        .when(~F.coalesce("Quantity", F.lit("")).rlike(_WHOLE), "quantity is no whole number")
        .when(~F.coalesce("Price", F.lit("")).rlike(_DECIMAL), "price is no number")
    )
    parsed = parsed.withColumn("reason", reason)
    return parsed.withColumns({name: F.when(F.col("reason").isNull(), F.col(name)) for name in FIELDS})
