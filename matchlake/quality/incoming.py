"""Pre-load checks of the feed for constraint violations and data lost to rejected snapshots."""

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.documents import (
    SIDES,
    DEFAULT_COMPETITION,
    Competition,
    flat_column_exprs,
)
from matchlake.operators.constraints import (
    find_rule_violations,
    find_duplicate_keys,
    find_orphan_keys,
)
from matchlake.operators.merge import ARRIVAL_COLUMN, union_all
from matchlake.plans.documents import POSITION_COLUMNS
from matchlake.plans.silver import build_silver_rules
from matchlake.plans.snapshots import get_valid_documents


def find_missing_values(documents: DataFrame) -> DataFrame:
    """Return one row per document and missing required value, with duplicates removed."""
    missing_value_rules = {
        "match_id": "match_id IS NULL",
        "match_date": "utc_date IS NULL OR utc_date = ''",
        **{f"{side}_name": f"{side}.id <> 0 AND {side}.name IS NULL" for side in SIDES},
    }
    violations = find_rule_violations(
        documents,
        missing_value_rules,
        "column_name",
        keep=[*POSITION_COLUMNS, "match_id"],
    )
    return violations.select(*POSITION_COLUMNS, "column_name", "match_id").distinct()


def find_unknown_teams(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Find team ids in ``matches`` but not in ``teams``, with home and away reference counts."""
    sides = matches.selectExpr(
        "match_id", "posexplode(array(home_team_id, away_team_id)) AS (side, team_id)"
    )
    return find_orphan_keys(
        sides,
        teams,
        "team_id",
        home_refs="count_if(side = 0)",
        away_refs="count_if(side = 1)",
        lowest_match_id="min(match_id)",
    )


def find_foreign_key_violations(
    teams: DataFrame, matches: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find orphan team ids in STORED matches and INCOMING documents, labeled by ``origin``."""
    incoming_df = documents.selectExpr(
        *POSITION_COLUMNS,
        *flat_column_exprs("match_id", "home_team_id", "away_team_id"),
    )
    return union_all(
        find_unknown_teams(teams, df).selectExpr(f"'{origin}' AS origin", "*")
        for origin, df in (("STORED", matches), ("INCOMING", incoming_df.distinct()))
    )


def find_duplicate_match_ids(documents: DataFrame) -> DataFrame:
    """Find duplicate match ids, both across the feed and within each snapshot.

    A ``documents`` count of 1 means the duplicates are redeliveries of the same document.
    """
    non_null_id_df = documents.filter("match_id IS NOT NULL")
    distinct_count_expr = f"count(DISTINCT {', '.join(POSITION_COLUMNS)})"
    snapshot_duplicates = find_duplicate_keys(
        non_null_id_df, ["snapshot_ts", "match_id"], documents=distinct_count_expr
    )
    feed_duplicates = find_duplicate_keys(
        non_null_id_df, ["match_id"], documents=distinct_count_expr
    )
    return snapshot_duplicates.selectExpr(
        "'snapshot_match' AS key_name", "*"
    ).unionByName(
        feed_duplicates.selectExpr("'match' AS key_name", "*"), allowMissingColumns=True
    )


def rejection_losses(
    snapshots: DataFrame, competition: Competition | None = DEFAULT_COMPETITION
) -> DataFrame:
    """Find matches whose latest valid version is in a snapshot rejected due to another element.

    Each row also shows the version that silver loads instead, if any.
    """
    version_expr = f"struct({ARRIVAL_COLUMN}, is_loaded, status)"
    latest_versions = (
        get_valid_documents(snapshots, build_silver_rules(competition))
        .groupBy("match_id")
        .agg(
            *aliased_columns(
                newest=f"max({version_expr})",
                loaded=f"max({version_expr}) FILTER (WHERE is_loaded)",
            )
        )
    )
    return latest_versions.filter("NOT newest.is_loaded").selectExpr(
        "match_id",
        f"newest.{ARRIVAL_COLUMN}.object_name",
        f"int(newest.{ARRIVAL_COLUMN}.pos) AS pos",
        "newest.status AS lost_status",
        f"loaded.{ARRIVAL_COLUMN}.object_name AS loaded_object_name",
        "loaded.status AS loaded_status",
    )
