"""Audit stored matches for data quality issues that would silently distort gold."""

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.scoring import (
    HAS_SEASON,
    HAS_TWO_TEAMS,
    IS_FINISHED,
    LEAGUE_STAGE,
    LIVE,
    SEASON,
    STATUSES,
    case_by_outcome,
    is_in,
)
from matchlake.functions.times import (
    DAY,
    ntz_to_utc_timestamp,
    micros_between,
    seconds_between,
    utc_date,
)
from matchlake.operators.constraints import find_rule_violations, find_duplicate_keys
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.plans.results import with_team_name
from matchlake.schemas import GOAL_COLUMNS

_HAS_SCORE = "full_time_home IS NOT NULL AND full_time_away IS NOT NULL"
_IMPLIED_WINNER = case_by_outcome(
    "full_time_home", "full_time_away", "'HOME_TEAM'", "'DRAW'", "'AWAY_TEAM'"
)
_MICROS_SINCE_KICKOFF = micros_between("match_date", ntz_to_utc_timestamp("updated_at"))

# Maps each rule name to a SQL predicate that is true when a match violates the rule.
MATCH_RULES = {
    "MISSING_SCORE": f"{IS_FINISHED} AND NOT ({_HAS_SCORE})",
    "MISSING_TEAM": f"{IS_FINISHED} AND (home_team_id IS NULL OR away_team_id IS NULL)",
    "SELF_MATCH": "home_team_id = away_team_id",
    "NEGATIVE_GOALS": f"least({', '.join(GOAL_COLUMNS)}) < 0",
    "HALF_ABOVE_FULL": "half_time_home > full_time_home OR half_time_away > full_time_away",
    "WRONG_WINNER": (
        f"{IS_FINISHED} AND duration = 'REGULAR' AND {_HAS_SCORE} "
        f"AND NOT winner <=> {_IMPLIED_WINNER}"
    ),
    "UNKNOWN_STATUS": f"match_status IS NULL OR NOT {is_in('match_status', STATUSES)}",
    "STUCK": f"{is_in('match_status', LIVE)} AND {_MICROS_SINCE_KICKOFF} > {DAY}",
}


def find_match_violations(matches: DataFrame) -> DataFrame:
    """Return one row per match and violated rule in ``MATCH_RULES``."""
    violations = find_rule_violations(
        matches, MATCH_RULES, "rule", keep=["match_id", "competition_id"]
    )
    return violations.select("match_id", "rule", "competition_id")


def duplicate_fixtures(matches: DataFrame) -> DataFrame:
    """Find matches with the same home team, away team and UTC date as another match id.

    ``kept_match_id`` suggests which to keep: the one most recently updated by the source.
    """
    fixture_key = ("home_team_id", "away_team_id", "match_day")
    fixtures = matches.filter(
        "home_team_id IS NOT NULL AND away_team_id IS NOT NULL"
    ).selectExpr(
        "*",
        f"{utc_date('match_date')} AS match_day",
        "struct(full_time_home, full_time_away) AS score",
    )
    duplicates = find_duplicate_keys(
        fixtures,
        fixture_key,
        kept_match_id="max(struct(last_updated, match_id)).match_id",
        scores_differ="min(score) <> max(score)",
    )
    return null_safe_lookup_join(fixtures, duplicates, fixture_key, "inner").selectExpr(
        "match_id", "kept_match_id", "match_day", "row_count AS copies", "scores_differ"
    )


def unbalanced_pairings(matches: DataFrame) -> DataFrame:
    """Find team pairs that meet in a league season, but not exactly once home and once away."""
    league_matches = matches.filter(
        f"stage = '{LEAGUE_STAGE}' AND {HAS_SEASON} AND {HAS_TWO_TEAMS}"
    )
    pair_key = aliased_columns(
        team_a="least(home_team_id, away_team_id)",
        team_b="greatest(home_team_id, away_team_id)",
    )
    home_counts = aliased_columns(
        a_home="count_if(home_team_id < away_team_id)",
        b_home="count_if(home_team_id > away_team_id)",
    )
    problem_expr = """CASE WHEN a_home + b_home = 1 THEN 'MISSING'
                      WHEN a_home > 0 AND b_home > 0 THEN 'REPEATED' ELSE 'BOTH' END"""
    return (
        league_matches.groupBy(*SEASON, *pair_key)
        .agg(*home_counts)
        .filter("a_home <> 1 OR b_home <> 1")
        .selectExpr("*", f"{problem_expr} AS problem")
    )


def reconcile_raw(
    raw_matches: DataFrame, teams: DataFrame, matches: DataFrame
) -> DataFrame:
    """Report whether each match is in raw, silver or both, and what differs between the two."""
    names_expr = "struct(home_team_name, away_team_name) AS names"
    silver_df = with_team_name(matches, teams, "home_team_id", "home_team_name")
    silver_df = with_team_name(
        silver_df, teams, "away_team_id", "away_team_name"
    ).selectExpr(
        "match_id", f"struct(match_status, match_date, {names_expr}) AS silver"
    )
    kickoff_expr = f"{ntz_to_utc_timestamp('match_date')} AS match_date"
    raw_df = raw_matches.selectExpr(
        "match_id", f"struct(match_status, {kickoff_expr}, {names_expr}) AS raw"
    )
    presence_expr = """CASE WHEN raw IS NULL THEN 'SILVER_ONLY'
                       WHEN silver IS NULL THEN 'RAW_ONLY' ELSE 'BOTH' END"""
    return raw_df.join(silver_df, "match_id", "full").select(
        "match_id",
        *aliased_columns(
            presence=presence_expr,
            raw_status="raw.match_status",
            silver_status="silver.match_status",
            status_differs="if(presence = 'BOTH', NOT raw_status <=> silver_status, NULL)",
            kickoff_shift_seconds=seconds_between(
                "raw.match_date", "silver.match_date"
            ),
            names_differ="raw.names <> silver.names",
        ),
    )
