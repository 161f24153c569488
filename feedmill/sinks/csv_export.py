"""CSV exports with a header that round-trip whitespace, quotes, line breaks, empty strings and nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

from feedmill.storage import Folder

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A null is written as an empty field and an empty string as "". The reader parses both as null unless `nullValue`
# is set to something else, so use a sentinel with Unicode noncharacters, which are not meant for interchange.
_UNUSED_NULL_MARKER = "\ufdd0null\ufdd0"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for the export dialect. Pass its `save` to `Folder.publish` or `publish_partitions`."""
    return df.write.format("csv").options(**_DIALECT)


def read_csv_export(folder: Folder, schema: str) -> DataFrame:
    """Read a CSV export. `schema` may include the partition column of its subfolders."""
    return (
        folder.spark.read.schema(schema)
        .options(
            **_DIALECT, multiLine=True, nullValue=_UNUSED_NULL_MARKER, mode="FAILFAST"
        )
        .csv(folder.path)
    )
