"""Scoring rules and the source's match status and stage values."""

WIN_POINTS = 3
DRAW_POINTS = 1

# Source match statuses. Comparisons are exact, so 'finished' does not count as a result.
FINISHED = "FINISHED"
UPCOMING = ("SCHEDULED", "TIMED")
LIVE = ("IN_PLAY", "PAUSED")
OPEN_STATUSES = (*UPCOMING, *LIVE, "POSTPONED", "SUSPENDED")
CANCELLED_OR_POSTPONED = ("CANCELLED", "POSTPONED")
STATUSES = (*OPEN_STATUSES, FINISHED, "CANCELLED", "AWARDED")

# Source competition stages. Knockout stages are ordered from earliest to latest.
LEAGUE_STAGE = "REGULAR_SEASON"
KNOCKOUT_STAGES = ("LAST_16", "QUARTER_FINALS", "SEMI_FINALS", "FINAL")

# SQL predicates on the match table.
IS_FINISHED = f"match_status = '{FINISHED}'"
HAS_TWO_TEAMS = "home_team_id <> away_team_id"
IS_RESULT = f"{IS_FINISHED} AND {HAS_TWO_TEAMS}"
HAS_SEASON = "competition_id IS NOT NULL AND season_id IS NOT NULL"

SEASON = ("competition_id", "season_id")


def is_in(value: str, choices: tuple[str, ...]) -> str:
    """Check whether a string exactly matches one of ``choices``."""
    return f"{value} IN ({', '.join(map(repr, choices))})"


def goals(count: str) -> str:
    """Default a null goal count to 0 and cast it to BIGINT so differences do not overflow."""
    return f"bigint(coalesce({count}, 0))"


def points(scored: str, conceded: str) -> str:
    """Return the league points earned for a score."""
    return case_by_outcome(scored, conceded, str(WIN_POINTS), str(DRAW_POINTS), "0")


def case_by_outcome(
    scored: str, conceded: str, on_win: str, on_draw: str, on_loss: str
) -> str:
    """Build a CASE expression that selects a value for a win, draw or loss."""
    return (
        f"CASE WHEN {scored} > {conceded} THEN {on_win} "
        f"WHEN {scored} = {conceded} THEN {on_draw} ELSE {on_loss} END"
    )
