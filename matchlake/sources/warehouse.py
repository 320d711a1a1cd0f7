"""The warehouse's three layers, their tables, and their SQL catalog views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.folders import Folder
from matchlake.functions.columns import quoted, string_literal
from matchlake.operators.merge import ARRIVAL_COLUMN, arrival_column_for
from matchlake.sources.layer import DraftVersion, Layer, Version, build_empty_query
from matchlake.sources.releases import get_latest_release, try_publish_release

SILVER_TEAMS = "silver_team"
SILVER_MATCHES = "silver_matches"
GOLD_STATS = "gold_team_stats"
GOLD_STANDINGS = "gold_league_standings"
RAW_MATCHES = "raw_matches"
DATA_TABLES = (SILVER_TEAMS, SILVER_MATCHES, GOLD_STATS, GOLD_STANDINGS, RAW_MATCHES)

SILVER_REPORT = "silver_load_report"
SILVER_QUARANTINE = "silver_quarantine"
RAW_REPORT = "raw_load_report"
GOLD_TALLIES = "gold_tallies"
GOLD_RUN_LOG = "gold_run_log"

PRIMARY_KEYS = {
    SILVER_TEAMS: ("team_id",),
    SILVER_MATCHES: ("match_id",),
    GOLD_STATS: ("team_id",),
    GOLD_STANDINGS: ("competition_id", "team_id"),
    RAW_MATCHES: ("match_id",),
    SILVER_REPORT: ("object_name",),
    SILVER_QUARANTINE: ("snapshot_ts", "pos"),
    RAW_REPORT: ("object_name",),
}

TEAM_DETAIL_COLUMNS = ("team_name", "short_name", "tla", "crest")

# Each report row records the release that wrote it.
_REPORT_SCHEMA = schemas.extend(schemas.LOAD_REPORT, _release=schemas.BIGINT)
_SILVER_SCHEMAS = {
    SILVER_TEAMS: schemas.extend(
        schemas.TEAMS,
        **{arrival_column_for(name): schemas.ARRIVAL for name in TEAM_DETAIL_COLUMNS},
    ),
    SILVER_MATCHES: schemas.extend(
        schemas.MATCHES, **{ARRIVAL_COLUMN: schemas.ARRIVAL}
    ),
    SILVER_REPORT: _REPORT_SCHEMA,
    SILVER_QUARANTINE: schemas.QUARANTINE,
}
# Merges rewrite the retained JSON, which zstd stores in about half the space of the default codec.
_SILVER_WRITE_OPTIONS = {"compression": "zstd"}
_GOLD_SCHEMAS = {
    GOLD_STATS: schemas.TEAM_STATS,
    GOLD_STANDINGS: schemas.STANDINGS,
    GOLD_TALLIES: schemas.TALLIES,
    GOLD_RUN_LOG: schemas.RUN_LOG,
}
_RAW_SCHEMAS = {RAW_MATCHES: schemas.RAW_MATCHES, RAW_REPORT: _REPORT_SCHEMA}

# In SQL, both gold tables are read through one view, so one statement updates them atomically.
_PAIR_VIEW = "gold_pair"
_PAIR_TABLES = (GOLD_STATS, GOLD_STANDINGS)


class Warehouse:
    """The silver, gold and raw layers under one location. Each layer is published atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.silver = Layer(
            spark,
            self.folder.locate("silver"),
            _SILVER_SCHEMAS,
            self._renew_views,
            _SILVER_WRITE_OPTIONS,
        )
        self.gold = Layer(
            spark, self.folder.locate("gold"), _GOLD_SCHEMAS, self._renew_views
        )
        self.raw = Layer(
            spark, self.folder.locate("raw"), _RAW_SCHEMAS, self._renew_views
        )
        self._catalog = Folder(spark, self.folder.locate("catalog"))

    @property
    def layers(self) -> tuple[Layer, ...]:
        """The silver, gold and raw layers."""
        return self.silver, self.gold, self.raw

    def initialize(self) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        for layer in self.layers:
            layer.create()

    def adopt(self, **locations: str | list[str]) -> None:
        """Bootstrap empty tables from existing Parquet data, by table name, without copying it."""

        def adopt_tables(draft: DraftVersion) -> None:
            for table in locations.keys() & draft.tables.keys():
                if draft.folders(table):
                    raise ValueError(f"{table} already holds data")
                paths = locations[table]
                draft.adopt(table, *([paths] if isinstance(paths, str) else paths))

        for layer in {self._layer_of(table) for table in locations}:
            layer.update(adopt_tables)

    def table(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self._layer_of(name).read(name)

    def register(self, namespace: str) -> None:
        """Expose every table as a ``namespace.table`` SQL view, creating the namespace if needed.

        The registration is persisted. Later jobs that share the catalog refresh the views whenever
        they publish, until the namespace is registered for another warehouse. The two gold tables
        are updated together atomically.
        """
        quoted_namespace = quoted(namespace)
        location = string_literal(self._catalog.uri)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted_namespace} LOCATION {location}"
        )
        self.spark.sql(
            f"COMMENT ON NAMESPACE {quoted_namespace} IS {string_literal(self.folder.uri)}"
        )
        while namespace not in (release := get_latest_release(self._catalog))[1]:
            try_publish_release(
                self._catalog, release[0] + 1, release[1] | {namespace: True}
            )
        for layer in self.layers:
            self._renew_views(layer)
        for table in _PAIR_TABLES:
            view_sql = f"SELECT {table}.* FROM {quoted_namespace}.{_PAIR_VIEW} WHERE table_name = '{table}'"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted_namespace}.{table} AS {view_sql}"
            )

    def _renew_views(self, layer: Layer) -> None:
        catalog = self.spark.catalog
        namespaces = get_latest_release(self._catalog)[1]
        for namespace in filter(catalog.databaseExists, map(quoted, namespaces)):
            if catalog.getDatabase(namespace).description != self.folder.uri:
                continue
            applied_version = None
            # Recheck the version so the slower of two concurrent jobs cannot leave stale views.
            while (version := layer.current()).number != applied_version:
                for view, view_sql in _build_view_definitions(layer, version).items():
                    self.spark.sql(
                        f"CREATE OR REPLACE VIEW {namespace}.{view} AS {view_sql}"
                    )
                applied_version = version.number

    def _layer_of(self, table: str) -> Layer:
        for layer in self.layers:
            if table in layer.schemas:
                return layer
        raise KeyError(f"The warehouse has no table named {table}")


def _build_view_definitions(layer: Layer, version: Version) -> dict[str, str]:
    """Return the SQL for each view over a version's folders, keyed by view name."""
    views = {table: _build_view_sql(layer, version, table) for table in layer.schemas}
    if not views.keys() >= set(_PAIR_TABLES):
        return views
    selects = []
    for table in _PAIR_TABLES:
        columns = ", ".join(
            f"{'struct(*)' if name == table else 'NULL'} AS {name}"
            for name in _PAIR_TABLES
        )
        selects.append(
            f"SELECT '{table}' AS table_name, {columns} FROM ({views.pop(table)})"
        )
    return {_PAIR_VIEW: " UNION ALL ".join(selects)} | views


def _build_view_sql(layer: Layer, version: Version, table: str) -> str:
    """Build SQL that unions one glob scan of the managed folders with a scan per adopted folder."""
    schema = StructType(
        [f for f in version.schema(table) if not f.name.startswith("_")]
    )
    table_root = f"{layer.folder.locate(table)}/"
    folders = version.folders(table)
    paths = [folder for folder in folders if not folder.startswith(table_root)]
    if managed_folders := [
        folder.removeprefix(table_root)
        for folder in folders
        if folder.startswith(table_root)
    ]:
        paths.append(table_root + "{" + ",".join(managed_folders) + "}")
    columns = ", ".join(map(quoted, schema.names))
    selects = [f"SELECT {columns} FROM parquet.{quoted(path)}" for path in paths]
    return " UNION ALL ".join(selects) or build_empty_query(schema)
