"""Date-partitioned CSV files for tools outside Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from postloom.storage import files
from postloom.storage.tables import DatePartitionedTable


class CsvTable(DatePartitionedTable):
    """A date-partitioned table of UTF-8 RFC 4180 files with headers, whose values round-trip losslessly."""

    file_format = "csv"
    options = {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        # This defaults to NUL, which makes the reader drop NUL characters next to a quote.
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": "true",
        "multiLine": "true",
        # An explicit separator prevents the reader from normalising line breaks inside values.
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so this limits how much one task has to read.
        "maxRecordsPerFile": "200000",
    }

    def _load(self, folders: Sequence[str]) -> DataFrame:
        return super()._load(folders).fillna("")

    def _write_empty_day(self, folder: str) -> None:
        header = ",".join(
            name for name in self.schema.names if name != self.date_column
        )
        files.create_file(self.spark, f"{folder}/part-00000.csv", f"{header}\n")
