"""Column names and schemas for the feed and all store tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def table_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema by appending nullable ``columns`` to the fields of ``base``, if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# Maps the nine required CSV headers to field names.
CSV_HEADERS = {
    "Transaction ID": "transaction_id",
    "Date": "sale_date",
    "Customer ID": "customer_id",
    "Gender": "gender",
    "Age": "age",
    "Product Category": "product_category",
    "Quantity": "quantity",
    "Price per Unit": "price_per_unit",
    "Total Amount": "total_amount",
}
RAW_FIELDS = tuple(CSV_HEADERS.values())
TYPED_FIELDS = tuple(
    "sale_ts" if field == "sale_date" else field for field in RAW_FIELDS
)

# Non-key source fields. The sales table's other non-key columns are derived from these.
NON_KEY_INPUT_FIELDS = tuple(
    f for f in TYPED_FIELDS if f not in ("transaction_id", "total_amount")
)

# Per-run data quality counters, in audit log column order.
COUNTERS = (
    "total_rows_input",
    "duplicate_rows_dropped",
    "rows_dropped_null_required",
    "rows_dropped_type_conversion",
    "rows_dropped_business_rules",
    "rows_output_clean",
    "total_rows_dropped",
)
COUNTER_TYPES = dict.fromkeys(COUNTERS, LongType())

RAW_SALES = table_schema(
    src_seq=LongType(),
    received_on=DateType(),
    **dict.fromkeys(RAW_FIELDS, StringType()),
)

REJECTED_ROWS = table_schema(
    RAW_SALES,
    drop_reason=StringType(),
    failed_fields=StringType(),
    duplicate_of=LongType(),
)

CSV_LINES = table_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

FILE_CHECKS = table_schema(
    file_name=StringType(),
    status=StringType(),
    record_count=LongType(),
    overlong_records=LongType(),
    missing_columns=StringType(),
    extra_columns=IntegerType(),
)

STORED_FILE_CHECKS = table_schema(FILE_CHECKS, run_id=LongType())

TYPED_RECORD = table_schema(
    transaction_id=LongType(),
    sale_ts=TimestampNTZType(),
    customer_id=StringType(),
    gender=StringType(),
    age=DoubleType(),
    product_category=StringType(),
    quantity=DoubleType(),
    price_per_unit=DoubleType(),
    total_amount=DoubleType(),
)

SALES = table_schema(
    TYPED_RECORD,
    age_group=StringType(),
    sale_month=IntegerType(),
    sale_year=IntegerType(),
)

QUARANTINED_SALES = table_schema(SALES, failed_fields=StringType())

SUMMARY = table_schema(
    summary_date=DateType(),
    metric=StringType(),
    dimension=StringType(),
    metric_value=DoubleType(),
    run_timestamp=TimestampNTZType(),
)

# The stored summary adds a transaction count and an exact decimal sum for each metric.
STORED_SUMMARY = table_schema(
    SUMMARY, transactions=LongType(), exact_value=DecimalType(38, 4)
)

SUMMARY_EXPORT = table_schema(
    summary_date=DateType(),
    metric=StringType(),
    dimension=StringType(),
    value=DoubleType(),
    run_timestamp=TimestampNTZType(),
)

SUMMARY_HISTORY = StructType(
    [*table_schema(run_id=LongType(), summary_scope=StringType()), *SUMMARY]
)

QUALITY_LOG = table_schema(
    run_id=LongType(), **COUNTER_TYPES, run_timestamp=TimestampNTZType()
)

# The stored log adds load metrics for each run. These columns are null for imported runs.
STORED_QUALITY_LOG = table_schema(
    QUALITY_LOG,
    run_key=StringType(),
    batch_rows=LongType(),
    rows_inserted=LongType(),
    high_water_mark=DateType(),
    stored_rows=LongType(),
    stored_revenue=DoubleType(),
)

LOAD_CHECKPOINT = table_schema(last_processed_date=DateType())

DASHBOARD_SLICES = table_schema(
    slice_id=LongType(),
    product_category=StringType(),
    gender=StringType(),
    month_from=IntegerType(),
    month_to=IntegerType(),
)
