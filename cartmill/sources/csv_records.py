"""Parse and validate CSV records against a table's schema.

Invalid records get a `reject_reason` and retain their raw text, file path and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)

from cartmill.functions.csv_fields import (
    has_unclosed_quote,
    parse_value,
    split_record,
    unquote,
)
from cartmill.operators.constraints import REJECT_REASON
from cartmill.operators.ordered import OrderedRows
from cartmill.schemas import TEXT, Table
from cartmill.storage.folders import Folder

_PROVENANCE_COLUMNS = ("file_path", "line_no", "line_text")


def parse_csv_records(csv_lines: DataFrame, folder: str, table: Table) -> DataFrame:
    """Parse the rows of `csv_lines` (one record each) from files in `folder`, skipping headers."""
    is_in_folder = col("file_path").startswith(f"{folder}/")
    return _parse_records(csv_lines.where(is_in_folder & (col("line_no") > 1)), table)


def parse_csv_files(folder: Folder, table: Table) -> DataFrame:
    """Parse CSV files with the same validation as `parse_csv_records`; fail on a header mismatch."""
    header_names = transform(split_record(col("line_text")), unquote)
    header_error = raise_error(concat("file_path", lit(f" is no file of {table.name}")))
    is_record = when(col("line_no") > 1, True).when(
        header_names == lit(table.columns), False
    )
    return _parse_records(
        _read_records(folder).where(is_record.otherwise(header_error)), table
    )


def _read_records(folder: Folder) -> DataFrame:
    """Return each record's `file_path`, `line_text` and starting `line_no`.

    Lines are concatenated when a quoted field contains a newline. If the result would be
    malformed, the quote is treated as unmatched and each line becomes a separate record.
    """
    grouped_lines = (
        _read_lines(folder)
        .groupBy("file_path", "record")
        .agg(sort_array(collect_list(struct("line_no", "text"))).alias("lines"))
    )
    return grouped_lines.select(
        "file_path",
        col("lines")[0]["line_no"].cast("int").alias("line_no"),
        _strip_carriage_return(array_join("lines.text", "\n")).alias("line_text"),
    )


def _read_lines(folder: Folder) -> DataFrame:
    """Read lines and assign each a `record` ID: the number of that record's last line.

    A line ends either inside or outside a quoted field. Each line sets, toggles or preserves this
    quote state, so prefix scans can track it across file splits. Whether a multiline record is
    well-formed depends only on its closing line.
    """
    text = col("value")
    lines = folder.spark.read.text(folder.pattern, lineSep="\n").select(
        col("_metadata.file_path").alias("file_path"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        text.alias("text"),
        has_unclosed_quote(text).cast("int").alias("opens"),
        has_unclosed_quote(concat(lit('"'), text)).cast("int").alias("stays_open"),
    )
    opens_quote = col("opens")
    stays_open = col("stays_open")
    toggle_count = col("reversals")
    base_state = when(opens_quote == stays_open, opens_quote + toggle_count)
    is_closed = (coalesce(base_state, "settled_before", lit(0)) + toggle_count) % 2 == 0
    ends_record = isnotnull(
        split_record(concat(lit('"'), _strip_carriage_return(col("text"))))
    )
    end_line_no = when(is_closed, when(ends_record, col("line_no")).otherwise(0))
    # Columns from earlier scans are only visible to the next scan after a `where`.
    scanned = (
        OrderedRows.of(lines, "place", "file_path")
        .running_sum(line_no=lit(1), reversals=(opens_quote > stays_open).cast("int"))
        .where(lit(True))
        .previous(settled_before=base_state)
        .where(lit(True))
        .following(end=end_line_no)
    )
    record_id = when(~is_closed & (col("end") > 0), col("end")).otherwise(
        col("line_no")
    )
    return scanned.rows.withColumn("record", record_id)


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _parse_records(records: DataFrame, table: Table) -> DataFrame:
    reject_reason = coalesce(
        when(isnull("_fields"), "malformed"),
        when(array_size("_fields") != len(table.columns), "wrong_field_count"),
    )
    untyped_df = records.withColumn("_fields", split_record(col("line_text"))).select(
        *(
            unquote(get("_fields", i)).alias(name)
            for i, name in enumerate(table.columns)
        ),
        reject_reason.alias(REJECT_REASON),
        *_PROVENANCE_COLUMNS,
    )
    return _cast_fields(untyped_df, table)


def _cast_fields(untyped_df: DataFrame, table: Table) -> DataFrame:
    """Cast fields to their declared types and reject records with unparseable numbers."""
    numeric_fields = [field for field in table.schema if field.dataType != TEXT]
    typed_df = untyped_df.withColumnsRenamed(
        {field.name: f"_{field.name}" for field in numeric_fields}
    )
    typed_df = typed_df.withColumns(
        {
            field.name: parse_value(col(f"_{field.name}"), field.dataType)
            for field in numeric_fields
        }
    )
    parse_errors = (
        when(isnull(field.name) & isnotnull(f"_{field.name}"), f"bad_{field.name}")
        for field in numeric_fields
    )
    return typed_df.withColumn(
        REJECT_REASON, coalesce(REJECT_REASON, *parse_errors)
    ).select(
        *table.columns,
        REJECT_REASON,
        *(
            when(isnotnull(REJECT_REASON), col(name)).alias(name)
            for name in _PROVENANCE_COLUMNS
        ),
    )
