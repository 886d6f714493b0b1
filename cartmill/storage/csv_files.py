"""Read and write CSV files with a header, RFC 4180 quoting and nulls as empty fields."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from cartmill.storage.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit file size: multiline CSV is not splittable, so each file is read by a single task.
_MAX_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, parent: Folder, name: str) -> None:
    """Overwrite the folder `parent / name` with CSV files named in partition order."""
    options = {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "maxRecordsPerFile": _MAX_RECORDS_PER_FILE,
    }
    with parent.staging() as staging_folder:
        df.write.options(**options).csv((staging_folder / name).path)


def read_csv(
    folder: Folder, schema: StructType, *, keep_empty_text: bool = False
) -> DataFrame:
    """Read CSV files with a declared schema, failing on a header mismatch or malformed record.

    Empty fields are read as null. Set `keep_empty_text` to preserve quoted empty strings.
    """
    options = {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": any(isinstance(field.dataType, StringType) for field in schema),
    }
    if keep_empty_text:
        # Unquoted empty fields are always null; a random sentinel keeps all other strings non-null.
        options["nullValue"] = uuid.uuid4().hex
    return folder.spark.read.schema(schema).options(**options).csv(folder.pattern)
