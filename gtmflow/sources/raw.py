"""Reading the raw extracts.

Raw tables are bounded Parquet datasets named after the extract (``leads``, ``opportunities``,
``opportunity_updates``, ``expenses_advertising``, ``expenses_salary_and_commissions``). Column
names are matched case-insensitively and emitted in lower case; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LEAD_COLUMNS = [
    "lead_id",
    "form_submission_date",
    "sales_call_count",
    "sales_text_count",
    "sales_email_count",
    "first_sales_call_date",
    "first_text_sent_date",
    "first_meeting_booked_date",
    "last_sales_call_date",
    "last_sales_activity_date",
    "last_sales_email_date",
    "predicted_sales_with_owner",
    "marketplaces_used",
    "online_ordering_used",
    "cuisine_types",
    "location_count",
    "connected_with_decision_maker",
    "status",
    "converted_opportunity_id",
]

OPPORTUNITY_COLUMNS = [
    "opportunity_id",
    "stage_name",
    "lost_reason_c",
    "closed_lost_notes_c",
    "business_issue_c",
    "how_did_you_hear_about_us_c",
    "created_date",
    "demo_held",
    "demo_set_date",
    "demo_time",
    "close_date",
    "last_sales_call_date_time",
    "account_id",
]

# The columns each staging job requires, in raw order.
RAW_COLUMNS: dict[str, list[str]] = {
    "leads": LEAD_COLUMNS,
    "opportunities": OPPORTUNITY_COLUMNS,
    "expenses_advertising": ["month", "advertising"],
    "expenses_salary_and_commissions": ["month", "outbound_sales_team", "inbound_sales_team"],
}

# The change feed carries the opportunity columns plus the version stamp and deletion flag.
UPDATE_COLUMNS = OPPORTUNITY_COLUMNS + ["system_modstamp", "is_deleted"]

REQUIRED: dict[str, list[str]] = {
    **RAW_COLUMNS,
    "opportunity_updates": UPDATE_COLUMNS,
    "opportunity_reps": ["opportunity_id", "rep_id", "assigned_at"],
    "lead_touches": ["lead_id", "touched_at", "channel"],
}


class MissingColumnsError(ValueError):
    """A raw extract lacks columns a staging job requires."""


def _load(spark: SparkSession, name: str, location: str) -> DataFrame:
    base = location.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{base}/{name}")


def require_columns(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Select the required columns (case-insensitive match) under lower-case names, in the
    required order; raise ``MissingColumnsError`` naming every absent one."""
    wanted = columns if columns is not None else REQUIRED[name]
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in wanted if c not in by_lower]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    return df.select([F.col(f"`{by_lower[c]}`").alias(c) for c in wanted])


def read_source(spark: SparkSession, name: str, location: str, check: bool = True) -> DataFrame:
    """Scan one raw extract under ``location`` (``<location>/<name>.parquet`` or
    ``<location>/<name>``); with ``check`` keep and verify the required columns."""
    df = _load(spark, name, location)
    return require_columns(df, name) if check and name in REQUIRED else df


def input_version(df: DataFrame) -> str:
    """Names the content a scan reads: changes when a file is added, removed or replaced, also
    under its old name. Paths, sizes and times are summed up on the executors."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    found = df.select(file.alias("file")).distinct().agg(F.count("file").alias("n"), F.sum(F.col("file").cast("decimal(38,0)")).alias("total")).first()
    return f"{found.n}-{int(found.total or 0) % 2**64:x}"


def input_files(spark: SparkSession, name: str, location: str) -> DataFrame:
    """(path, length, modificationTime) of every file of an extract, without reading any."""
    base = f"{location.rstrip('/')}/{name}"
    columns = ["path", "length", "modificationTime"]
    try:
        return spark.read.format("binaryFile").load(f"{base}.parquet").select(columns)
    except AnalysisException:
        return spark.read.format("binaryFile").load(base).select(columns)


def raw_schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required (table_name, column_name) of the four raw extracts: whether a
    column of that name exists (case-insensitive) and its Spark type name. Reads schemas only."""
    rows = []
    for table, columns in RAW_COLUMNS.items():
        df = tables.get(table)
        fields = {f.name.lower(): f for f in df.schema.fields} if df is not None else {}
        for column in columns:
            field = fields.get(column)
            found = field.dataType.simpleString().lower() if field is not None else None
            rows.append((table, column, field is not None, found))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, found_type string"
    )


def assert_schema_ok(check: DataFrame) -> None:
    """Stop a refresh when ``raw_schema_check`` reports a missing column."""
    missing = check.where(~F.col("present")).select("table_name", "column_name").collect()
    if missing:
        names = ", ".join(f"{r.table_name}.{r.column_name}" for r in missing)
        raise MissingColumnsError(f"raw extracts lack required columns: {names}")
