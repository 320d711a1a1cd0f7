"""Team graph connectivity and entity resolution of team ids into clubs."""

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.scoring import IS_FINISHED, IS_RESULT
from matchlake.operators.graph import connected_components
from matchlake.operators.similarity import find_similar_pairs
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.scratch import materialize

_EDGE_COLUMNS = {
    "a": "least(home_team_id, away_team_id)",
    "b": "greatest(home_team_id, away_team_id)",
}


def find_team_components(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Find the connected components of stored teams, using finished matches as edges.

    Ratings are only comparable within a component. Edges with null or unknown ids are ignored.
    """
    edges = (
        matches.filter(IS_RESULT).select(*aliased_columns(**_EDGE_COLUMNS)).distinct()
    )
    for side in _EDGE_COLUMNS:
        edges = null_safe_lookup_join(
            edges, teams.selectExpr(f"team_id AS {side}"), [side], "left_semi"
        )
    return connected_components(teams.selectExpr("team_id AS node"), edges).selectExpr(
        "node AS team_id", "component AS component_id", "size AS component_size"
    )


def resolve_clubs(teams: DataFrame) -> DataFrame:
    """Transitively cluster team ids that share a crest or a name (ignoring case and spaces).

    Each team gets an edge to the smallest id with the same name or crest, avoiding all-pairs edges.
    """
    identity_keys = teams.selectExpr(
        "team_id AS a",
        "posexplode(array(replace(lower(team_name), ' '), crest)) AS (kind, mark)",
    ).filter("mark <> ''")
    key_stats = identity_keys.groupBy("kind", "mark").agg(
        *aliased_columns(b="min(a)", holders="count(*)")
    )
    edges = null_safe_lookup_join(
        identity_keys, key_stats.filter("holders > 1"), ["kind", "mark"], "inner"
    )
    return connected_components(teams.selectExpr("team_id AS node"), edges).selectExpr(
        "node AS team_id", "component AS club_id", "size AS club_size"
    )


def compute_club_totals(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each team's club and the club's finished match count across all its team ids."""
    team_clubs = materialize(resolve_clubs(teams))
    pair_counts = (
        matches.filter(IS_FINISHED).groupBy(*aliased_columns(**_EDGE_COLUMNS)).count()
    )
    for side in _EDGE_COLUMNS:
        club_lookup = team_clubs.selectExpr(
            f"team_id AS {side}", f"club_id AS club_{side}"
        )
        pair_counts = null_safe_lookup_join(pair_counts, club_lookup, [side])
    club_totals = (
        pair_counts.selectExpr(
            "count", "explode(array_distinct(array(club_a, club_b))) AS club_id"
        )
        .groupBy("club_id")
        .agg(*aliased_columns(club_matches="sum(count)"))
    )
    return null_safe_lookup_join(team_clubs, club_totals, ["club_id"]).fillna(
        0, ["club_matches"]
    )


def find_similar_names(teams: DataFrame) -> DataFrame:
    """Find all team pairs whose trimmed, lowercased names are within an edit distance of 2."""
    names = teams.selectExpr("team_id AS id", "trim(lower(team_name)) AS text").filter(
        "text <> ''"
    )
    return find_similar_pairs(names).toDF("team_a", "team_b", "distance")
