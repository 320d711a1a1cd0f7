"""Expressions for filtering, validating and flattening typed match documents.

A document has the fields in ``schemas.MATCH_FIELDS``. They are top-level columns by default; pass
a prefix such as ``"doc."`` when they are nested in a struct.
"""

from dataclasses import dataclass

from matchlake.functions.columns import string_literal
from matchlake.functions.times import parse_timestamp, is_malformed
from matchlake.schemas import PERIODS

SIDES = ("home_team", "away_team")

# Match table columns as expressions over a document. Fields of a null struct evaluate to null.
FLAT_COLUMNS = {
    "match_id": "match_id",
    "competition_id": "competition.id",
    "season_id": "season.id",
    "matchday": "matchday",
    "stage": "stage",
    "area_id": "area.id",
    "area_name": "area.name",
    "match_date": parse_timestamp("utc_date"),
    "last_updated": parse_timestamp("last_updated"),
    "match_status": "status",
    "winner": "score.winner",
    "duration": "score.duration",
    **{
        f"{period}_{side}": f"score.{period}.{side}"
        for period in PERIODS
        for side in ("home", "away")
    },
    "home_team_id": "home_team.id",
    "away_team_id": "away_team.id",
    "referee_primary_id": "get(referees, 0).id",
    "referee_primary_name": "get(referees, 0).name",
    "referee_primary_nationality": "get(referees, 0).nationality",
}


def flat_column_exprs(*names: str) -> list[str]:
    """Return ``selectExpr`` expressions that extract the given match table columns from documents."""
    return [f"{FLAT_COLUMNS[name]} AS {name}" for name in names]


@dataclass(frozen=True)
class Competition:
    """A competition to track, matched by code or ID because the source may omit either."""

    code: str
    id: int


# The competition that the warehouse tracks by default.
DEFAULT_COMPETITION = Competition(code="PL", id=2021)


def has_match_id(prefix: str = "") -> str:
    """Build a predicate for documents with a match ID. The source sends null or 0 if it is missing."""
    return f"{prefix}match_id <> 0"


def is_tracked(competition: Competition | None, prefix: str = "") -> str:
    """Build a predicate for documents with a match ID in ``competition`` (any competition if None)."""
    if competition is None:
        return has_match_id(prefix)
    code_predicate = f"{prefix}competition.code = {string_literal(competition.code)}"
    return f"{has_match_id(prefix)} AND ({code_predicate} OR {prefix}competition.id = {competition.id:d})"


def may_be_tracked(competition: Competition | None, json_text: str) -> str:
    """Build a cheap raw JSON prefilter for ``competition`` that has no false negatives.

    A matching document contains the code or the ID, unless their characters are Unicode-escaped.
    """
    if competition is None or not competition.code.isalnum():
        return "true"
    substrings = competition.code, str(abs(competition.id)), "\\u"
    return " OR ".join(
        f"contains({json_text}, {string_literal(substring)})"
        for substring in substrings
    )


def fault(prefix: str = "") -> str:
    """Build an expression for the reason a document fails silver validation, or null if valid.

    Teams are loaded from the same documents as their matches, so the only team ID that can be
    missing from the team table is 0, which is never stored.
    """
    checks = {
        "kick-off time is missing": f"coalesce({prefix}utc_date, '') = ''",
        "kick-off time is malformed": is_malformed(f"{prefix}utc_date"),
        "time of last update is malformed": is_malformed(f"{prefix}last_updated"),
        "a side has team id 0": " OR ".join(f"{prefix}{side}.id = 0" for side in SIDES),
        "a team has no name": " OR ".join(
            f"({prefix}{side}.id IS NOT NULL AND {prefix}{side}.name IS NULL)"
            for side in SIDES
        ),
    }
    return first_matching_reason(checks)


def first_matching_reason(checks: dict[str, str]) -> str:
    """Build a CASE expression returning the reason for the first true condition, otherwise null."""
    branches = (
        f"WHEN {condition} THEN {string_literal(reason)}"
        for reason, condition in checks.items()
    )
    return f"CASE {' '.join(branches)} END"
