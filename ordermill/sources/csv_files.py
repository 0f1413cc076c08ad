"""Write CSV exports and read them back as typed staging tables.

An export named ``x`` is stored as ``x.csv`` in the output directory. Spark writes it as a directory of part
files, but a single file can also be read. Fields can contain line breaks, which makes Spark read each file
in a single task, so large files are split into records first (see ``csv_ranges``).
"""

import uuid
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import TABLES, Schema, to_ddl
from ordermill.session import run_concurrently
from ordermill.sources.csv_ranges import split_large_files
from ordermill.storage import Location, eager_checkpoint

# RFC 4180 quoting and ISO timestamps. Spark's defaults escape with a backslash, trim spaces and drop NULs.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][xxx]",
    "timeZone": "UTC",
}

# Maps each loadable export to its staging table.
STAGING_TABLES = {
    "sales_order": "stage_so",
    "order_line": "stage_ol",
    "email_log": "stage_log",
}
_REQUIRED_FIELDS = {
    "sales_order": {
        "so_number",
        "order_date",
        "total_amount",
        "total_quantity",
        "line_count",
    },
    "order_line": {"so_number", "quantity", "unit_price", "line_total"},
    "email_log": {"message_id", "processing_status"},
}


def write_csv(
    rows: DataFrame, out_dir: str, name: str, *, keep_empty_text: bool = False
) -> None:
    """Overwrite one export.

    Nulls and empty strings are written as empty fields. With ``keep_empty_text``, empty strings are
    written as ``""`` instead.
    """
    empty_value = '""' if keep_empty_text else ""
    writer = rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, emptyValue=empty_value, lineSep="\n"
    )
    writer.csv(f"{out_dir}/{name}.csv")


def write_csv_outputs(
    spark: SparkSession, outputs: Mapping[str, DataFrame], out_dir: str
) -> None:
    """Overwrite several exports concurrently."""
    run_concurrently(
        spark, *(partial(write_csv, df, out_dir, name) for name, df in outputs.items())
    )


def read_csv(
    spark: SparkSession,
    out_dir: str,
    name: str,
    schema: Schema,
    required: Collection[str] = (),
    *,
    keep_empty_text: bool = False,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read one export. Empty fields become null; with ``keep_empty_text``, only unquoted ones do.

    A header mismatch, a malformed record or an empty ``required`` field is an error. ``range_bytes`` sets
    how many bytes of a large file each task reads, and affects neither results nor errors.
    """
    # Spark's CSV parser strips commas from decimals, which would turn a manually entered 1,5 into 15.
    decimal_cols = [
        column for column, dtype in schema.items() if dtype.startswith("decimal")
    ]

    def validated_column_sql(column: str) -> str:
        if column not in required and column not in decimal_cols:
            return column
        error = f"raise_error(concat('Bad {column} in {name}.csv: ', nvl(string({column}), 'empty')))"
        if column not in required:
            error = f"if({column} IS NULL, NULL, {error})"
        return f"coalesce(try_cast({column} AS {schema[column]}), {error}) AS {column}"

    schema_ddl = to_ddl(schema | dict.fromkeys(decimal_cols, "string"))
    # Spark substitutes nullValue for unquoted empty fields, then reads any field equal to it as null.
    options = _CSV_OPTIONS | (
        {"nullValue": uuid.uuid4().hex} if keep_empty_text else {}
    )
    export = Location(spark, out_dir) / f"{name}.csv"
    reader = spark.read.schema(schema_ddl).options(**options)
    df = reader.csv(
        export.escaped_path(), multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    split_files, records = split_large_files(export, list(schema), range_bytes)
    if split_files:
        unsplit_rows = df.filter(~F.col("_metadata.file_name").isin(split_files))
        df = unsplit_rows.union(_parse_records(records, name, schema_ddl, options))
    return df.selectExpr(*map(validated_column_sql, schema))


def read_staged_csv(spark: SparkSession, export_dir: str) -> list[DataFrame]:
    """Eagerly read and validate the exported order headers, lines and email log to fail fast on bad records.

    A lazy read could miss errors, because column pruning makes Spark parse only the fields a query uses.
    """

    def read_and_checkpoint(name: str) -> DataFrame:
        schema = TABLES[STAGING_TABLES[name]]
        return eager_checkpoint(
            read_csv(spark, export_dir, name, schema, _REQUIRED_FIELDS[name])
        )

    return run_concurrently(
        spark, *(partial(read_and_checkpoint, name) for name in STAGING_TABLES)
    )


def _parse_records(
    records: DataFrame, name: str, schema_ddl: str, options: dict[str, str]
) -> DataFrame:
    parse_options = options | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_malformed",
    }
    parsed = records.select(
        F.from_csv("record", f"{schema_ddl}, _malformed string", parse_options).alias(
            "row"
        )
    )
    error = F.raise_error(
        F.concat(F.lit(f"Malformed record in {name}.csv: "), "row._malformed")
    )
    validated_row = F.when(F.isnull("row._malformed"), F.array("row")).otherwise(error)
    return parsed.select(F.inline(validated_row)).drop("_malformed")
