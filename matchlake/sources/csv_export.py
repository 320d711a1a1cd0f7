"""Lossless CSV exports for tools that cannot read Parquet."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake.folders import Folder

# RFC 4180 quoting, no whitespace trimming, and UTC timestamps with microsecond precision. Nulls
# are written as empty fields and empty strings as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so each must be small enough for one task to read.
_ROWS_PER_FILE = 1_000_000

_CURRENT_DIR = "current"
_PREVIOUS_DIR = "_earlier"
_SCHEMA_FILE = "_schema.json"


class CsvExport:
    """A CSV export in ``<location>/current``. New exports are staged and swapped in when complete.

    Previous exports are archived in ``_earlier``, because the library only deletes data that it
    created in the same run.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def write(self, df: DataFrame, folder_by: str) -> str:
        """Replace the export with ``df``, partitioned by ``folder_by``, and return its path."""
        export_id = uuid.uuid4().hex[:12]
        staging_dir = f"_unfinished/{export_id}"
        writer = df.hint("rebalance", folder_by).write.partitionBy(folder_by)
        writer.options(maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS).csv(
            self._folder.locate(staging_dir)
        )
        self._folder.write_text(f"{staging_dir}/{_SCHEMA_FILE}", df.schema.json())
        if self._folder.exists(_CURRENT_DIR):
            self._folder.create(_PREVIOUS_DIR)
            self._move(_CURRENT_DIR, f"{_PREVIOUS_DIR}/{export_id}")
        self._move(staging_dir, _CURRENT_DIR)
        return self.location()

    def location(self) -> str:
        """Return the path of the current export, which is stable across exports."""
        return self._folder.locate(_CURRENT_DIR)

    def read(self) -> DataFrame:
        """Read the current export using its saved schema."""
        if not self._folder.exists(_CURRENT_DIR):
            raise FileNotFoundError(f"Nothing has been exported to {self._folder.uri}")
        schema = StructType.fromJson(
            json.loads(self._folder.read_text(f"{_CURRENT_DIR}/{_SCHEMA_FILE}"))
        )
        # With the default nullValue, quoted empty strings would also be read as null.
        reader = self._spark.read.schema(schema).options(
            nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
        )
        return reader.csv(self.location(), multiLine=True, mode="FAILFAST").select(
            *schema.names
        )

    def _move(self, name: str, new_name: str) -> None:
        if not self._folder.rename(name, new_name):
            raise OSError(f"Cannot move {name} to {new_name} in {self._folder.uri}")
