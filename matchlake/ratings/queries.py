"""Team rating and clustering queries over an extract's stored tables."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.ratings import identity, strength
from matchlake.sources.extract import Extract, Source


def team_elo_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's monthly Elo rating across all competitions."""
    return strength.compute_elo_ratings(Extract(spark, source).matches)


def team_adjusted_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's all-time Colley rating, which adjusts for opponent strength."""
    return strength.compute_colley_ratings(Extract(spark, source).matches)


def team_pagerank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's PageRank in the loser-to-winner graph."""
    return strength.compute_pagerank(Extract(spark, source).matches)


def team_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's connected component in the match graph."""
    extract = Extract(spark, source)
    return identity.find_team_components(extract.teams, extract.matches)


def team_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's club and the club's match count across all its team ids."""
    extract = Extract(spark, source)
    return identity.compute_club_totals(extract.teams, extract.matches)


def similar_team_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return team pairs with similar names, which may be misspelled duplicates of one club."""
    return identity.find_similar_names(Extract(spark, source).teams)
