"""Analytics queries over the stored tables of an extract."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import competitions, fixtures, officials, seasons, teams
from matchlake.functions.scoring import SEASON
from matchlake.plans import gold
from matchlake.sources.extract import Extract, Source


def season_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute standings per competition and season using the same rules as the gold table."""
    extract = Extract(spark, source)
    return gold.compute_standings(
        gold.compute_team_stats(extract.teams, extract.matches, SEASON), SEASON
    )


def matchday_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute standings and rank changes after each matchday of each season."""
    return seasons.matchday_standings(Extract(spark, source).matches)


def home_away_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's home and away records per season, ranked separately."""
    return seasons.home_away_table(Extract(spark, source).matches)


def head_to_head_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute season standings, breaking ties on points by head-to-head results."""
    return seasons.head_to_head_standings(Extract(spark, source).matches)


def title_race(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each team has clinched, is out of or is still in each season's title race."""
    return seasons.title_race(Extract(spark, source).matches)


def strength_of_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Rate each team's opponents by their results against all other teams."""
    return seasons.strength_of_schedule(Extract(spark, source).matches)


def season_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each team's league and points per match with the previous playing year."""
    return seasons.season_movements(Extract(spark, source).matches)


def competition_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up matches, outcomes and goals by season, competition and area, with a grand total."""
    return competitions.competition_rollup(Extract(spark, source).matches)


def cup_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each team's run in each knockout competition."""
    return competitions.cup_runs(Extract(spark, source).matches)


def biggest_wins(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three wins by margin per competition and season."""
    extract = Extract(spark, source)
    return competitions.biggest_wins(extract.teams, extract.matches)


def team_form(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's rolling five-match form after every result."""
    return teams.team_form(Extract(spark, source).matches)


def team_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's longest streaks and its current streak."""
    return teams.team_streaks(Extract(spark, source).matches)


def head_to_head_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    extract = Extract(spark, source)
    return teams.head_to_head_records(extract.teams, extract.matches)


def half_time_turnarounds(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each team recovers from a half-time deficit or loses a half-time lead."""
    return teams.half_time_turnarounds(Extract(spark, source).matches)


def fixture_congestion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rest time, recent match count and scheduling conflicts per team and match."""
    return fixtures.fixture_congestion(Extract(spark, source).matches)


def fixture_previews(spark: SparkSession, source: Source) -> DataFrame:
    """Return both teams' form and their last meeting before each unplayed fixture."""
    return fixtures.fixture_previews(Extract(spark, source).matches)


def referee_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate goals and actual versus expected home wins per primary referee."""
    return officials.referee_stats(Extract(spark, source).matches)


def official_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Count match assignments per official and team."""
    return officials.official_assignments(Extract(spark, source).matches)
