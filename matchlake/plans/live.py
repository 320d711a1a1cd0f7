"""Read extract tables directly from a warehouse and a lake instead of from copies."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchlake.plans.snapshots import get_typed_documents
from matchlake.sources.extract import (
    DOCUMENTS,
    RESPONSES,
    SNAPSHOTS,
    STORED_TABLE_NAMES,
)
from matchlake.sources.objects import BronzeFolder
from matchlake.sources.warehouse import Warehouse


class MissingSourceError(LookupError):
    """A query reads a feed table whose location was not provided."""


class LiveTables:
    """The warehouse tables, pinned to their current versions, plus any feed tables provided.

    Args:
        warehouse: The warehouse containing the stored tables.
        bronze: The folder containing the snapshots.
        responses: The location of the Parquet table of source API responses.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        bronze: BronzeFolder | None = None,
        responses: str | None = None,
    ):
        self._spark = warehouse.spark
        self._bronze = bronze
        self._responses = responses
        versions = [layer.current() for layer in warehouse.layers]
        self._stored = {
            name: (version, table)
            for table, name in STORED_TABLE_NAMES.items()
            for version in versions
            if table in version.tables
        }

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table with its declared schema."""
        if table in self._stored:
            version, name = self._stored[table]
            return version.read(name).select(*schema.names)
        if table == RESPONSES and self._responses:
            return self._spark.read.schema(schema).parquet(self._responses)
        if table == SNAPSHOTS and self._bronze:
            return self._bronze.read()
        if table == DOCUMENTS and self._bronze:
            return get_typed_documents(self._bronze.read())
        missing_source = "table of responses" if table == RESPONSES else "lake"
        raise MissingSourceError(
            f"Reading {table} needs the location of the {missing_source}"
        )

    def folders(self, table: str) -> list[str]:
        """Return the Parquet data folders of a stored table."""
        version, name = self._stored[table]
        return version.folders(name)
