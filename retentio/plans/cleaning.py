"""Validation jobs over the raw extracts of a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retentio.operators import cancellations, cleaning as ops
from retentio.operators.cleaning import DEFAULT_RULES, CleaningRules
from retentio.operators.features import DEFAULT_CUTOFF, split_audit as split_audit_op
from retentio.operators.merge import key_slot, possible_matches, slot_bits
from retentio.operators.partitions import commit_partitions, partition_name, read_partitions, read_written, write_partitions
from retentio.plans.reference_sql import ANNOTATED_LINES_CTE, PSEUDONYMIZE_CUSTOMERS_SQL, VALIDATE_EXTRACTS_SQL
from retentio.sources.csv_records import parse_records
from retentio.sources.extracts import (
    CSV_LABEL,
    DEFAULT_EXTRACTS,
    SOURCE_INDEX,
    SOURCE_ORDER,
    TYPED_COLUMNS,
    Extract,
    read_extract,
    table_path,
    typed_extract,
    union_sources,
)
from retentio.sources.tables import latest_per_key, read_table, write_report, write_table
from retentio.sources.workspace import output_dir

ANNOTATED_COLUMNS = TYPED_COLUMNS + ops.FLAG_COLUMNS
CLEAN_COLUMNS = TYPED_COLUMNS + ["revenue", "invoice_month"]
CLEAN_SCHEMA = (
    "sheet_source string, line_no long, invoice_id string, stock_code string, description string, quantity long, unit_price double, "
    "transaction_date timestamp_ntz, customer_id string, country string, revenue decimal(18,4), invoice_month string"
)
LINE_KEY = ["sheet_source", "line_no"]


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts stacked and typed under standard names (with the internal input-order column)."""
    return union_sources(spark, data_dir)


def annotated_lines(spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Typed lines with quality flags, keeping the internal input-order column."""
    return ops.annotate_lines(typed_lines(spark, data_dir), rules)


def saved_clean_lines(spark: SparkSession, folder: str) -> DataFrame | None:
    """The clean table that ``validate_extracts`` or ``load_lines`` has written under ``folder``, or None."""
    path = f"{folder.rstrip('/')}/clean_transactions"
    saved = read_partitions(spark, path, CLEAN_SCHEMA)
    if saved is None:
        try:
            saved = spark.read.schema(CLEAN_SCHEMA).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
    positions = F.create_map(*[F.lit(x) for i, label in enumerate(SOURCE_ORDER) for x in (label, i)])
    return saved.withColumn(SOURCE_INDEX, positions[F.col("sheet_source")])


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean invoice lines (with the internal input-order column) as a lazy plan.

    A data folder that holds the clean table of an earlier ``validate_extracts`` isn't validated again.
    """
    saved = saved_clean_lines(spark, data_dir)
    return saved if saved is not None else ops.clean_transactions(annotated_lines(spark, data_dir))


def annotate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line of both extracts, typed, with the seven quality flags."""
    return annotated_lines(spark, data_dir).select(*ANNOTATED_COLUMNS)


def validate_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    write: bool = True,
) -> DataFrame:
    """Validate both extracts and return the clean invoice-line table.

    With ``write`` (the default) the annotated lines are written first and every
    later step reads that table, so the raw extracts are parsed once and the
    lineage is cut; then the clean lines (partitioned by ``invoice_month``), the
    cleaning audit and the quality summary are written under ``out_dir``.
    """
    if not write:
        return ops.clean_transactions(annotated_lines(spark, data_dir, rules), rules).select(*CLEAN_COLUMNS)
    base = output_dir(spark, "validate_extracts", out_dir)
    annotated_path = write_table(annotated_lines(spark, data_dir, rules), f"{base}/annotated_lines")
    annotated = spark.read.parquet(annotated_path)
    clean = ops.clean_transactions(annotated, rules)
    write_table(clean.select(*CLEAN_COLUMNS), f"{base}/clean_transactions", partition_by=["invoice_month"], gathered=True)
    write_report(ops.cleaning_audit(annotated, rules), f"{base}/cleaning_audit")
    write_report(ops.quality_summary(annotated, rules), f"{base}/quality_summary")
    return clean.select(*CLEAN_COLUMNS)


def validated_clean_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean lines for a job that reads them several times: the saved table, or one written now.

    The result keeps the internal input-order column and has no lineage to the raw extracts.
    """
    saved = saved_clean_lines(spark, data_dir)
    if saved is not None:
        return saved
    base = output_dir(spark, "validated_lines", out_dir)
    write_table(clean_lines(spark, data_dir).select(*CLEAN_COLUMNS), f"{base}/clean_transactions", partition_by=["invoice_month"], gathered=True)
    return saved_clean_lines(spark, base)


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines for a job that only works out customers from them and reads them several times.

    They come without descriptions and unit prices. Unless a clean table is saved, they are written
    to a working folder in the order in which validation leaves them, by month.
    """
    saved = saved_clean_lines(spark, data_dir)
    if saved is not None:
        return saved
    lines = clean_lines(spark, data_dir).select(*[c for c in CLEAN_COLUMNS if c not in ("description", "unit_price")], SOURCE_INDEX)
    return spark.read.schema(lines.schema).parquet(write_table(lines, f"{output_dir(spark, 'purchase_lines')}/lines"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaning rule: lines concerned over the whole input and lines remaining."""
    return ops.cleaning_audit(annotated_lines(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data quality summary of the cleaning run."""
    return ops.quality_summary(annotated_lines(spark, data_dir))


def approx_quality_summary(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Quality summary with sketch-based distinct counts for very large inputs."""
    return ops.approx_quality_summary(clean_lines(spark, data_dir), relative_error)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the typed raw lines before cleaning."""
    return ops.profile_columns(typed_lines(spark, data_dir))


def pseudonymize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable pseudonyms ``CUST_000001`` onward in order of first clean appearance."""
    return ops.pseudonymize_customers(clean_lines(spark, data_dir))


def split_audit(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Size and time span of the training and holdout sides at ``cutoff``."""
    return split_audit_op(clean_lines(spark, data_dir), cutoff)


#: Some 100 bytes each.
MAX_NAMES_SENT = 1_000_000


def pseudonymized_clean_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean lines with pseudonyms in place of customer numbers, written by ``invoice_month``.

    The numbers themselves only pass through a separate working table, so the delivered
    folder can be handed on as it is. Up to MAX_NAMES_SENT pseudonyms go to every executor, so
    that the lines, which are stored by month already, stay where they are.
    """
    clean = validated_clean_lines(spark, data_dir)
    names = ops.pseudonymize_customers(clean)
    few = names.limit(MAX_NAMES_SENT + 1).count() <= MAX_NAMES_SENT
    masked = ops.apply_pseudonyms(clean, F.broadcast(names) if few else names).select(*CLEAN_COLUMNS)
    base = output_dir(spark, "pseudonymized_clean_lines", out_dir)
    path = write_table(masked, f"{base}/clean_transactions", partition_by=["invoice_month"], gathered=few)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


PSEUDONYMIZED_CLEAN_LINES_SQL = f"""WITH names AS ({PSEUDONYMIZE_CUSTOMERS_SQL}), lines AS ({VALIDATE_EXTRACTS_SQL})
SELECT lines.* REPLACE (names.pseudonym AS customer_id) FROM lines JOIN names USING (customer_id)"""


def load_lines(spark: SparkSession, table_dir: str, delivered: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Bring the clean table under ``table_dir`` up to date with a delivery; returns the table.

    ``delivered`` holds typed lines (``typed_lines``), new or corrected; each takes the place of
    the stored line with its (sheet_source, line_no). ``withdrawn`` holds keys of lines that no
    longer count. A line may so become the first of its kind, or stop being it.

    Lines are stored by month. Equal contents have equal times, so only months with a line that
    comes, goes or changes are written again, and only lines that may equal such a line are judged
    again; the others stay where they are. Jobs that take ``table_dir`` as their data folder read
    the clean table from there.

    The lines are committed last, and what a delivery changes is found by comparing with them.
    So a load that broke off can be repeated, and a repeated load changes nothing.
    """
    lines_path, clean_path = f"{table_dir}/lines", f"{table_dir}/clean_transactions"
    delivered = delivered.withColumn("month", F.date_format("transaction_date", "yyyy-MM"))
    judged = ops.flag_duplicates(delivered)
    stored, touched = read_partitions(spark, lines_path, judged.schema), set()
    if stored is not None:
        changes = _changes(stored, delivered, withdrawn)
        changes = spark.read.schema(changes.schema).parquet(write_table(changes, f"{table_dir}/changes/{uuid.uuid4().hex[:12]}"))
        touched = {r[0] for r in changes.where("changed").select("month").distinct().collect()}
        if not touched:
            return read_partitions(spark, clean_path, CLEAN_SCHEMA)
        replaced = delivered.select(*LINE_KEY)
        if withdrawn is not None:
            replaced = replaced.unionByName(withdrawn.select(*LINE_KEY))
        alike, others = _alike(read_partitions(spark, lines_path, judged.schema, only=touched), changes)
        kept = alike.join(replaced, LINE_KEY, "left_anti").select(*delivered.columns)
        judged = ops.flag_duplicates(kept.unionByName(delivered.where(partition_name("month").isin(touched)))).unionByName(others)
    new_lines = write_partitions(judged, lines_path, "month")
    clean = ops.clean_transactions(ops.quality_flags(read_written(spark, new_lines, judged.schema))).select(*CLEAN_COLUMNS)
    commit_partitions(spark, clean_path, write_partitions(clean, clean_path, "invoice_month"), touched)
    commit_partitions(spark, lines_path, new_lines, touched)
    return read_partitions(spark, clean_path, CLEAN_SCHEMA)


def _slot() -> Column:
    return key_slot(*ops.DUPLICATE_KEYS)


def _changes(stored: DataFrame, delivered: DataFrame, withdrawn: DataFrame | None) -> DataFrame:
    """The contents of delivered and withdrawn lines, before and after, as bits per month, and whether any of these lines ``changed``.

    Lines are compared by a fingerprint of all columns. Stored lines that no delivered or withdrawn
    one can replace are left out before the others are moved.
    """
    columns = delivered.columns
    keys = delivered.select(*LINE_KEY)
    stored = possible_matches(stored, keys if withdrawn is None else keys.unionByName(withdrawn.select(*LINE_KEY)), LINE_KEY)
    # nulls leave a hash as it is, so they are told apart by place
    state = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    old, new = (
        lines.select(*LINE_KEY, partition_name("month").alias(f"{side}_month"), _slot().alias(f"{side}_slot"), state.alias(f"{side}_state"))
        for side, lines in (("old", stored), ("new", delivered))
    )
    if withdrawn is not None:
        new = new.unionByName(withdrawn.select(*LINE_KEY), allowMissingColumns=True)
    changed = ~F.col("new_state").eqNullSafe(F.col("old_state"))
    sides = F.array(*[F.struct(F.col(f"{side}_month").alias("month"), F.col(f"{side}_slot").alias("slot")) for side in ("old", "new")])
    contents = new.join(old, LINE_KEY, "left").select(changed.alias("changed"), F.inline(sides)).where("month is not null")
    return contents.groupBy("month", F.shiftright("slot", 6).alias("word")).agg(slot_bits("slot").alias("bits"), F.max("changed").alias("changed"))


def _alike(lines: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lines`` in two parts: those that may have one of the contents in ``changes``, and the others.

    The bits sent to every executor take at most 2 million rows, however many contents there are.
    """
    bits = changes.groupBy(F.col("word").alias("_word")).agg(F.bit_or("bits").alias("_bits"))
    marked = lines.withColumn("_slot", _slot()).withColumn("_word", F.shiftright("_slot", 6)).join(F.broadcast(bits), "_word", "left")
    hit = F.coalesce(F.getbit("_bits", F.col("_slot").bitwiseAND(63)) == 1, F.lit(False))
    return marked.where(hit).select(*lines.columns), marked.where(~hit).select(*lines.columns)


def load_csv_extract(spark: SparkSession, data_dir: str, table: str = "sheet_2011_12_csv", store_dir: str | None = None) -> DataFrame:
    """Take in an extract delivered as CSV text, one record to a row, and say what became of each record.

    Its lines are typed and judged like those of the other extracts, after which they come in
    order, and the clean ones join the clean table under ``store_dir``; loading them again adds
    nothing. Records that can't be read are written with their text and the reason. Reading CSV
    text costs more than all that follows, so the fields are written and read again from there.
    """
    base = output_dir(spark, "load_csv_extract", store_dir)
    if saved_clean_lines(spark, base) is None:
        load_lines(spark, base, typed_lines(spark, data_dir))
    run = f"{table}-{uuid.uuid4().hex[:8]}"
    parsed = parse_records(read_table(spark, data_dir, table)).withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
    parsed = spark.read.schema(parsed.schema).parquet(write_table(parsed, f"{base}/parsed_records/{run}"))
    unread = parsed.where("reason is not null").select("record_no", "record", "reason")
    write_table(unread, f"{base}/rejected_records/{run}")
    readable = parsed.where("reason is null").drop("record", "reason").withColumnRenamed("record_no", "line_no")
    typed = typed_extract(readable, CSV_LABEL, SOURCE_ORDER.index(CSV_LABEL))
    load_lines(spark, base, typed)
    clean = saved_clean_lines(spark, base).where(F.col("sheet_source") == CSV_LABEL).select("line_no", "revenue")
    lines = typed.join(clean.withColumn("status", F.lit("clean")), "line_no", "left").withColumn("status", F.coalesce("status", F.lit("dropped")))
    columns = [c for c in TYPED_COLUMNS if c not in LINE_KEY]
    lines = lines.select(F.col("line_no").alias("record_no"), "status", "invoice_id", "stock_code", *columns[2:], "revenue")
    return lines.unionByName(unread.select("record_no", F.lit("rejected").alias("status")), allowMissingColumns=True)


def match_cancellations(spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean purchases with the units cancelled later and the revenue net of these.

    Credits with units that no earlier purchase of the same customer and product can cover are
    written to ``unmatched_credits`` under ``out_dir``.
    """
    base = output_dir(spark, "match_cancellations", out_dir)
    lines = cancellations.purchases_and_credits(annotated_lines(spark, data_dir, rules), rules)
    lines = spark.read.parquet(write_table(lines, f"{base}/purchases_and_credits"))
    matched = spark.read.parquet(write_table(cancellations.match_cancellations(lines), f"{base}/matched_lines"))
    write_table(cancellations.unmatched_credits(matched), f"{base}/unmatched_credits")
    return cancellations.net_purchases(matched)


MATCH_CANCELLATIONS_SQL = f"""WITH {ANNOTATED_LINES_CTE},
moves AS (
    SELECT sheet_source, source_index, line_no, customer_id, stock_code, transaction_date, quantity, unit_price FROM clean
    UNION ALL
    SELECT sheet_source, source_index, line_no, customer_id, stock_code, transaction_date, quantity, unit_price FROM annotated
    WHERE is_cancelled AND has_valid_customer AND is_valid_date AND quantity < 0 AND NOT is_duplicate
),
numbered AS (
    SELECT *, upper(stock_code) AS product,
        row_number() OVER (PARTITION BY customer_id, upper(stock_code) ORDER BY transaction_date, quantity < 0, source_index, line_no) AS n
    FROM moves
),
summed AS (SELECT *, sum(quantity) OVER (PARTITION BY customer_id, product ORDER BY n) AS total FROM numbered),
held AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY customer_id, product ORDER BY n)) AS height FROM summed),
final AS (
    SELECT *, min(height) OVER (PARTITION BY customer_id, product ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lowest
    FROM held
),
kept AS (SELECT *, greatest(0, lowest - (height - quantity)) AS units FROM final WHERE quantity > 0)
SELECT sheet_source, line_no, customer_id, stock_code, transaction_date, quantity, CAST(quantity - units AS BIGINT) AS cancelled_quantity,
    CAST(round_even(units * unit_price * 10000, 0) / 10000 AS DECIMAL(18,4)) AS net_revenue
FROM kept"""


def redelivered_lines(
    spark: SparkSession, data_dir: str, table: str = "redelivery_2010_2011", extract: Extract = DEFAULT_EXTRACTS[1]
) -> tuple[DataFrame, DataFrame]:
    """Lines of an extract that were delivered again: corrected ones, typed, and the keys of withdrawn ones.

    Of several deliveries of a line the latest counts.
    """
    latest = latest_per_key(read_extract(spark, table_path(data_dir, table), extract.schema), "line_no", "delivery_no")
    corrected = typed_extract(latest.where("not withdrawn"), extract.label, DEFAULT_EXTRACTS.index(extract))
    return corrected, latest.where("withdrawn").select(F.lit(extract.label).alias("sheet_source"), "line_no")


def merge_clean_lines(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    deliveries: tuple[str, ...] = ("Year 2009-2010", "Year 2010-2011", "Year 2010-2011"),
) -> DataFrame:
    """Load extracts into the clean table one after the other, by (sheet_source, line_no).

    The default delivers the second extract twice: a re-delivery changes nothing.
    """
    base = output_dir(spark, "merge_clean_lines", table_dir)
    lines = typed_lines(spark, data_dir)
    for label in deliveries:
        table = load_lines(spark, base, lines.where(F.col("sheet_source") == label))
    return table
