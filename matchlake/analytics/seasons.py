"""League standings and related breakdowns per competition and season.

Matches are pre-aggregated per team and ranked with :class:`SkewAwareGroups`, so a skewed
competition with a third of all teams is not sorted by a single task.
"""

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.scoring import (
    FINISHED,
    HAS_SEASON,
    HAS_TWO_TEAMS,
    IS_FINISHED,
    LEAGUE_STAGE,
    SEASON,
    OPEN_STATUSES,
    WIN_POINTS,
    is_in,
    points,
)
from matchlake.functions.times import utc_date
from matchlake.operators.ordered import SkewAwareGroups, lead_value, group_max, position
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.plans.results import (
    STANDINGS_AGGREGATES,
    STANDINGS_ORDER,
    get_result_sides,
    get_season_sides,
    unpivot_sides,
)
from matchlake.scratch import materialize

_TEAM_SEASON_KEY = (*SEASON, "team_id")


def matchday_standings(matches: DataFrame) -> DataFrame:
    """Compute standings and rank changes after each matchday that has a result.

    Every team in the season appears on every matchday. Running totals are forward-filled until the
    team's next match, which parallelizes by team and avoids cross joining teams with matchdays.
    """
    matchday_stats = materialize(
        get_season_sides(matches.filter("matchday IS NOT NULL"), "matchday")
        .groupBy(*_TEAM_SEASON_KEY, "matchday")
        .agg(*aliased_columns(**STANDINGS_AGGREGATES))
    )
    # Plain windows are safe here: partitions hold one row per matchday regardless of season size.
    season_partition = f"PARTITION BY {', '.join(SEASON)}"
    calendar = (
        matchday_stats.select(*SEASON, "matchday")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER ({season_partition} ORDER BY matchday) AS step",
            f"int(count(*) OVER ({season_partition})) AS steps",
        )
    )
    team_window = f"OVER (PARTITION BY {', '.join(_TEAM_SEASON_KEY)} ORDER BY step)"
    running_totals = null_safe_lookup_join(
        matchday_stats, calendar, [*SEASON, "matchday"]
    ).selectExpr(
        *_TEAM_SEASON_KEY,
        "step AS played_at",
        f"if(lag(step) {team_window} IS NULL, 1, step) AS first_step",
        f"coalesce(lead(step) {team_window} - 1, steps) AS last_step",
        *(f"sum({name}) {team_window} AS {name}" for name in STANDINGS_AGGREGATES),
    )
    filled_totals = materialize(
        running_totals.selectExpr(
            "*", "explode(sequence(first_step, last_step)) AS step"
        ).selectExpr(
            *_TEAM_SEASON_KEY,
            "step",
            *(
                f"if(step < played_at, 0, {name}) AS {name}"
                for name in STANDINGS_AGGREGATES
            ),
        )
    )
    with_matchday = null_safe_lookup_join(
        filled_totals, calendar.drop("steps"), [*SEASON, "step"]
    )
    ranked = SkewAwareGroups(filled_totals, *SEASON, "step").rank(
        with_matchday, STANDINGS_ORDER
    )
    rank_change_expr = f"lag(rank) {team_window} - rank AS places_gained"
    return ranked.selectExpr(
        *SEASON, "matchday", "team_id", *STANDINGS_AGGREGATES, "rank", rank_change_expr
    )


def home_away_table(matches: DataFrame) -> DataFrame:
    """Return each team's home and away records per season, ranked separately."""
    metrics = {
        "played": "1",
        "points": "points",
        "scored": "scored",
        "conceded": "conceded",
    }
    venue_conditions = {"home": "is_home", "away": "NOT is_home"}
    agg_exprs = {
        f"{venue}_{name}": f"sum(if({condition}, {expr}, 0))"
        for venue, condition in venue_conditions.items()
        for name, expr in metrics.items()
    }
    standings = materialize(
        get_season_sides(matches)
        .groupBy(*_TEAM_SEASON_KEY)
        .agg(*aliased_columns(**agg_exprs))
    )
    season_groups = SkewAwareGroups(standings, *SEASON)
    for venue in venue_conditions:
        order_by = (
            f"{venue}_points DESC",
            f"{venue}_scored - {venue}_conceded DESC",
            "team_id",
        )
        standings = season_groups.rank(standings, order_by, f"{venue}_rank")
    return standings


def _team_opponent_stats(matches: DataFrame) -> DataFrame:
    """Aggregate standings metrics per season, team and opponent."""
    agg_exprs = aliased_columns(
        **STANDINGS_AGGREGATES, points_given=f"sum({points('conceded', 'scored')})"
    )
    return materialize(
        get_season_sides(matches)
        .groupBy(*_TEAM_SEASON_KEY, "opponent_id")
        .agg(*agg_exprs)
    )


def _with_opponent_totals(pair_stats: DataFrame) -> DataFrame:
    totals = pair_stats.groupBy(*_TEAM_SEASON_KEY).agg(
        *aliased_columns(opponent_played="sum(played)", opponent_points="sum(points)")
    )
    opponent_totals = totals.withColumnRenamed("team_id", "opponent_id")
    return null_safe_lookup_join(pair_stats, opponent_totals, [*SEASON, "opponent_id"])


def head_to_head_standings(matches: DataFrame) -> DataFrame:
    """Compute season standings, breaking points ties by head-to-head results (not recursively)."""
    pair_stats = _team_opponent_stats(matches)
    team_points = pair_stats.groupBy(*_TEAM_SEASON_KEY).agg(
        *aliased_columns(own_points="sum(points)")
    )
    is_tied = "own_points = opponent_points"
    standings = (
        null_safe_lookup_join(
            _with_opponent_totals(pair_stats), team_points, _TEAM_SEASON_KEY
        )
        .groupBy(*_TEAM_SEASON_KEY)
        .agg(
            *aliased_columns(
                points="sum(points)",
                goal_difference="sum(goal_difference)",
                mini_points=f"sum(if({is_tied}, points, 0))",
                mini_difference=f"sum(if({is_tied}, goal_difference, 0))",
            )
        )
    )
    tie_counts = team_points.groupBy(
        *SEASON, *aliased_columns(points="own_points")
    ).agg(*aliased_columns(tied_teams="count(*)"))
    tie_breaks = ("mini_points", "mini_difference")
    order_by = (
        *(f"{name} DESC" for name in ("points", *tie_breaks, "goal_difference")),
        "team_id",
    )
    ranked = SkewAwareGroups(pair_stats, *SEASON).rank(
        null_safe_lookup_join(standings, tie_counts, [*SEASON, "points"]), order_by
    )
    return ranked.select(
        *_TEAM_SEASON_KEY,
        "points",
        "goal_difference",
        "tied_teams",
        *tie_breaks,
        "rank",
    )


def title_race(matches: DataFrame) -> DataFrame:
    """Compute each team's maximum possible points and title status: CLINCHED, OUT or OPEN."""
    eligible_matches = matches.filter(
        f"{HAS_SEASON} AND {HAS_TWO_TEAMS} AND {is_in('match_status', (FINISHED, *OPEN_STATUSES))}"
    )
    team_totals = (
        unpivot_sides(eligible_matches, *SEASON, f"{IS_FINISHED} AS finished")
        .groupBy(*_TEAM_SEASON_KEY)
        .agg(
            *aliased_columns(
                points="sum(if(finished, points, 0))",
                remaining="count_if(NOT finished)",
            )
        )
        .selectExpr("*", f"points + {WIN_POINTS} * remaining AS max_points")
    )
    # Only the team with the highest max_points can have clinched, and only if its current points
    # exceed the second-highest max_points.
    ranked = SkewAwareGroups(eligible_matches, *SEASON).scan(
        team_totals,
        ["max_points DESC", "team_id"],
        place=position(),
        next_best=lead_value("max_points"),
        top_points=group_max("points"),
    )
    status_expr = """CASE WHEN place = 1 AND points > next_best THEN 'CLINCHED'
                      WHEN max_points < top_points THEN 'OUT' ELSE 'OPEN' END"""
    return ranked.select(
        *team_totals.columns,
        *aliased_columns(points_behind="top_points - points", verdict=status_expr),
    )


def strength_of_schedule(matches: DataFrame) -> DataFrame:
    """Compute opponents' average points per match against all other teams, per team and season."""
    strength_expr = (
        "try_divide(opponent_points - points_given, opponent_played - played)"
    )
    rated_count_expr = "sum(if(strength IS NULL, 0, played))"
    return (
        _with_opponent_totals(_team_opponent_stats(matches))
        .selectExpr("*", f"{strength_expr} AS strength")
        .groupBy(*_TEAM_SEASON_KEY)
        .agg(
            *aliased_columns(
                played="sum(played)",
                rated=rated_count_expr,
                points_per_match="sum(points) / sum(played)",
                opponent_strength=f"try_divide(sum(strength * played), {rated_count_expr})",
            )
        )
    )


def season_movements(matches: DataFrame) -> DataFrame:
    """Compare each team's main league and points per match year over year (July to June)."""
    league_matches = matches.filter(
        f"stage = '{LEAGUE_STAGE}' AND competition_id IS NOT NULL"
    )
    year_expr = f"year(add_months({utc_date('match_date')}, -6)) AS playing_year"
    main_league_expr = (
        "min(struct(-played AS most_played, competition_id, played, points_per_match))"
    )
    yearly_stats = (
        get_result_sides(league_matches, "competition_id", year_expr)
        .groupBy("team_id", "playing_year", "competition_id")
        .agg(*aliased_columns(played="count(*)", points_per_match="avg(points)"))
        .groupBy("team_id", "playing_year")
        .agg(*aliased_columns(league=main_league_expr))
    )
    # Each team has one row per year here, so the window partitions are small.
    previous_year_expr = (
        "first(league) OVER (PARTITION BY team_id ORDER BY playing_year "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return yearly_stats.selectExpr("*", f"{previous_year_expr} AS earlier").selectExpr(
        "team_id",
        "playing_year",
        "league.competition_id",
        "league.played",
        "league.points_per_match",
        "earlier.competition_id AS previous_competition_id",
        "earlier.points_per_match AS previous_points_per_match",
        "league.competition_id <> earlier.competition_id AS moved",
    )
