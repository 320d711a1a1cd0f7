"""Extracts of the feed and stored warehouse tables, read from Parquet copies or in place."""

from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.folders import Folder
from matchlake.scratch import allocate_location
from matchlake.sources.objects import BronzeFolder
from matchlake.sources.warehouse import (
    RAW_MATCHES,
    SILVER_MATCHES,
    SILVER_TEAMS,
    Warehouse,
)

_BYTES_PER_CORE = 2 * 1024 * 1024

RESPONSES = "api_responses"
SNAPSHOTS = "bronze_snapshots"
DOCUMENTS = "match_documents"
STORED_TABLE_NAMES = {
    SILVER_TEAMS: "stored_teams",
    SILVER_MATCHES: "stored_matches",
    RAW_MATCHES: "stored_raw_matches",
}


@runtime_checkable
class TableProvider(Protocol):
    """Interface for accessing an extract's tables."""

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table with its declared schema."""

    def folders(self, table: str) -> list[str]:
        """Return the Parquet paths of a stored table."""


# A folder of Parquet copies, or a provider that reads tables in place.
Source = str | TableProvider


class _ParquetTableProvider:
    """Reads ``<table>.parquet``, which may be a file or a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, repartitioning small payload tables to use every core.

        JSON compresses about 40x in Parquet, so even a few megabytes are expensive to parse.
        Tables that already have enough input splits are not shuffled.
        """
        [location], parallelism = (
            self.folders(table),
            self._spark.sparkContext.defaultParallelism,
        )
        df = self._spark.read.schema(schema).parquet(location)
        if table not in (RESPONSES, SNAPSHOTS):
            return df
        is_small = Folder(self._spark, location).size() < parallelism * _BYTES_PER_CORE
        return df.repartition(parallelism) if is_small else df

    def folders(self, table: str) -> list[str]:
        return [f"{self._folder}/{table}.parquet"]


class Extract:
    """Input tables for the named queries, each with its declared schema.

    The tables are read-only. Jobs that write get their own lake or warehouse on shared
    scratch storage.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._tables = (
            source
            if isinstance(source, TableProvider)
            else _ParquetTableProvider(spark, source)
        )

    @property
    def responses(self) -> DataFrame:
        """The source API responses that have not been landed yet."""
        return self._tables.read(RESPONSES, schemas.RESPONSES)

    @property
    def snapshots(self) -> DataFrame:
        """The landed bronze objects."""
        return self._tables.read(SNAPSHOTS, schemas.SNAPSHOTS)

    @property
    def documents(self) -> DataFrame:
        """The match documents from the feed, typed but not validated."""
        return self._tables.read(DOCUMENTS, schemas.DOCUMENTS)

    @property
    def teams(self) -> DataFrame:
        """The stored silver team table."""
        return self._tables.read(STORED_TABLE_NAMES[SILVER_TEAMS], schemas.TEAMS)

    @property
    def matches(self) -> DataFrame:
        """The stored silver match table."""
        return self._tables.read(STORED_TABLE_NAMES[SILVER_MATCHES], schemas.MATCHES)

    @property
    def raw_matches(self) -> DataFrame:
        """The stored raw match table."""
        return self._tables.read(STORED_TABLE_NAMES[RAW_MATCHES], schemas.RAW_MATCHES)

    def save(self, folder: str) -> None:
        """Copy all tables into a new extract."""
        stored_tables = zip(
            STORED_TABLE_NAMES.values(), (self.teams, self.matches, self.raw_matches)
        )
        feed_tables = {
            RESPONSES: self.responses,
            SNAPSHOTS: self.snapshots,
            DOCUMENTS: self.documents,
        }
        for name, df in (feed_tables | dict(stored_tables)).items():
            df.write.parquet(f"{folder}/{name}.parquet")

    def warehouse(self, *seed_tables: str) -> Warehouse:
        """Create a scratch warehouse seeded with the given stored tables; the rest start empty."""
        warehouse = Warehouse(self._spark, allocate_location(self._spark, "warehouse"))
        warehouse.adopt(
            **{
                table: self._tables.folders(STORED_TABLE_NAMES[table])
                for table in seed_tables
            }
        )
        return warehouse

    def restore_bronze(self) -> BronzeFolder:
        """Restore the extract's snapshots to a new bronze folder, one file per snapshot."""
        bronze = BronzeFolder(self._spark, allocate_location(self._spark, "lake"))
        bronze.write(self.snapshots)
        return bronze
