"""Reading raw invoice-line extracts.

Each extract is read with an explicit schema, its header spellings are mapped to
the standard names, its values are typed, and the extracts are stacked in a
fixed order with a ``sheet_source`` label. The stack order plus ``line_no`` is
the input order that duplicate detection, first-line choices and pseudonym
numbering rely on; it is carried in the internal column ``source_index``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from retentio.functions.text import normalize_customer_id, parse_text_timestamp, strip_text

# Header spellings of the raw extracts and the standard name each one maps to.
HEADER_SPELLINGS = {
    "Invoice": "invoice_id",
    "invoice": "invoice_id",
    "StockCode": "stock_code",
    "stockcode": "stock_code",
    "Description": "description",
    "description": "description",
    "Quantity": "quantity",
    "quantity": "quantity",
    "InvoiceDate": "transaction_date",
    "invoicedate": "transaction_date",
    "Price": "unit_price",
    "price": "unit_price",
    "UnitPrice": "unit_price",
    "Customer ID": "customer_id",
    "customer_id": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
    "country": "country",
}

# Further spellings met in delivered extracts.
HEADER_SPELLINGS.update({"invoice_date": "transaction_date", "Invoice Date": "transaction_date", "Unit Price": "unit_price"})

# Spellings already standard (invoice_id, stock_code, ...) are accepted as well.
REQUIRED_COLUMNS = [
    "invoice_id",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "transaction_date",
    "customer_id",
    "country",
]

TYPED_COLUMNS = ["sheet_source", "line_no"] + REQUIRED_COLUMNS

SOURCE_INDEX = "source_index"

# The two yearly extracts as delivered, each with its own header spelling and types.
SHEET_2009_2010_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

SHEET_2010_2011_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Extract:
    """One raw extract: its label, table name in a data folder, and schema."""

    label: str
    table: str
    schema: T.StructType


DEFAULT_EXTRACTS = (
    Extract("Year 2009-2010", "sheet_2009_2010", SHEET_2009_2010_SCHEMA),
    Extract("Year 2010-2011", "sheet_2010_2011", SHEET_2010_2011_SCHEMA),
)

# Label of the extract that follows them, delivered as CSV text.
CSV_LABEL = "December 2011"
# Input order of the lines: the extracts one after the other.
SOURCE_ORDER = [*(extract.label for extract in DEFAULT_EXTRACTS), CSV_LABEL]

# Date window of valid invoice times (inclusive, midnight at both ends).
VALID_FROM = "2009-12-01 00:00:00"
VALID_TO = "2011-12-31 00:00:00"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def standard_name(column: str) -> str:
    if column in HEADER_SPELLINGS:
        return HEADER_SPELLINGS[column]
    return column


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename known header spellings to standard names; other columns pass through.

    Fails when a required column is missing after renaming.
    """
    renames = {c: HEADER_SPELLINGS[c] for c in df.columns if c in HEADER_SPELLINGS}
    out = df.withColumnsRenamed(renames) if renames else df
    missing = [c for c in REQUIRED_COLUMNS if c not in out.columns]
    if missing:
        raise ValueError(f"extract is missing required columns: {missing}")
    return out


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType))


def coerce_types(df: DataFrame) -> DataFrame:
    """Type the standard columns of one extract.

    Text is trimmed; a null description becomes empty and a null country
    ``Unknown``; text times that are not real ``yyyy-MM-dd HH:mm:ss`` times and
    unparseable numbers become null; NaN becomes null; customer numbers are
    normalised (``20417.0`` -> ``20417``).
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def number(name: str, target: str):
        c = F.col(name)
        dt = types[name]
        if isinstance(dt, T.StringType):
            c = strip_text(c).try_cast("double")
        elif not _numeric(dt):
            c = c.try_cast("double")
        if isinstance(dt, (T.FloatType, T.DoubleType, T.StringType)) or not _numeric(dt):
            c = F.when(~F.isnan(c), c)
        return c.cast(target)

    ts_type = types["transaction_date"]
    if isinstance(ts_type, T.StringType):
        ts = parse_text_timestamp(F.col("transaction_date"))
    else:
        ts = F.col("transaction_date").try_cast("timestamp_ntz")

    return df.withColumns(
        {
            "invoice_id": strip_text(F.col("invoice_id").cast("string")),
            "stock_code": strip_text(F.col("stock_code").cast("string")),
            "description": strip_text(F.coalesce(F.col("description").cast("string"), F.lit(""))),
            "quantity": number("quantity", "long"),
            "transaction_date": ts,
            "unit_price": number("unit_price", "double"),
            "customer_id": normalize_customer_id(F.col("customer_id"), _numeric(types["customer_id"])),
            "country": strip_text(F.coalesce(F.col("country").cast("string"), F.lit("Unknown"))),
        }
    )


def _declared(header: T.StructType, schema: T.StructType) -> T.StructType:
    """The file's own columns, with the declared types of the times: headers may use any accepted spelling."""
    declared = {standard_name(f.name): f.dataType for f in schema.fields}
    times = (T.TimestampType, T.TimestampNTZType)
    return T.StructType(
        [T.StructField(f.name, declared.get(standard_name(f.name), f.dataType) if isinstance(f.dataType, times) else f.dataType) for f in header.fields]
    )


def read_extract(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one extract (Parquet, or CSV with a header) under the column names of its own header.

    Fails when a required column is missing. ``schema`` states how times are stored; all
    other columns keep the file's types, which ``coerce_types`` turns into the standard ones.
    """
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    raw = reader.csv(path) if fmt == "csv" else reader.parquet(path)
    missing = [c for c in REQUIRED_COLUMNS if c not in {standard_name(h) for h in raw.columns}]
    if missing:
        raise ValueError(f"extract {path} is missing required columns: {missing}")
    if schema is None or fmt == "csv":
        return raw
    return reader.schema(_declared(raw.schema, schema)).parquet(path)


def typed_extract(df: DataFrame, label: str, index: int) -> DataFrame:
    """Standardise and type one raw extract and tag it with its label and stack position."""
    std = coerce_types(standardize_columns(df))
    if "line_no" not in std.columns:
        raise ValueError("extract is missing its line_no ordering column")
    # as the fields of a generated row, values are typed once: filters on them would otherwise type them again for each condition
    typed = std.select(F.col("line_no").cast("long").alias("line_no"), F.inline(F.array(F.struct(*REQUIRED_COLUMNS))))
    return typed.select(F.lit(label).alias("sheet_source"), "line_no", *REQUIRED_COLUMNS, F.lit(index).cast("int").alias(SOURCE_INDEX))


def delivered_rows(spark: SparkSession, data_dir: str, extracts: Sequence[Extract] = DEFAULT_EXTRACTS) -> list[int]:
    """How many raw lines each extract holds; only the files' footers are read."""
    return [spark.read.parquet(table_path(data_dir, ex.table)).count() for ex in extracts]


def union_sources(
    spark: SparkSession, data_dir: str, extracts: Sequence[Extract] = DEFAULT_EXTRACTS, skip_missing: bool = False, max_rows: int | None = None
) -> DataFrame:
    """Stack the typed extracts of a data folder in order, tagging ``sheet_source``.

    An extract that can't be read fails the job. With ``skip_missing`` absent ones are left
    out, and the job fails only when none is there. ``max_rows`` takes only the first lines of
    each extract, for a trial run.
    """
    parts = []
    for index, ex in enumerate(extracts):
        try:
            raw = read_extract(spark, table_path(data_dir, ex.table), ex.schema)
        except AnalysisException as error:
            if skip_missing and error.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        typed = typed_extract(raw, ex.label, index)
        parts.append(typed if max_rows is None else typed.orderBy("line_no").limit(max_rows))
    if not parts:
        raise FileNotFoundError(f"no extract could be read from {data_dir}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
