"""Point-in-time fixture previews and fixture congestion as of each kick-off.

Both are logically range self-joins, which are quadratic in a team's match count. To avoid that,
the lookup timestamps are interleaved with the matches and resolved in a single ordered scan.
"""

from pyspark.sql import DataFrame

from matchlake.analytics.teams import FORM_LENGTH, MATCH_ORDER
from matchlake.functions.columns import aliased_columns
from matchlake.functions.scoring import (
    CANCELLED_OR_POSTPONED,
    FINISHED,
    HAS_TWO_TEAMS,
    IS_FINISHED,
    UPCOMING,
    is_in,
)
from matchlake.functions.times import DAY, SECOND, floor_units
from matchlake.operators.ordered import (
    SkewAwareGroups,
    lead_value,
    last_non_null,
    lag_value,
    running_sum,
    trailing_values,
)
from matchlake.plans.results import get_team_appearances, unpivot_sides

_CONGESTION_WINDOW = 14 * DAY

# Sort a fixture before results with the same kick-off so they do not leak into its preview.
_TIMELINE_ORDER = ("match_date", "is_result", "match_id")


def fixture_congestion(matches: DataFrame) -> DataFrame:
    """Compute rest time, the trailing 14-day match count and a clash flag per team and match.

    A clash means the team has another match less than a day away. Cancelled and postponed matches
    are excluded.
    """
    scheduled = matches.filter(
        f"match_status IS NULL OR NOT {is_in('match_status', CANCELLED_OR_POSTPONED)}"
    )
    appearances = get_team_appearances(
        scheduled, "match_id", "unix_micros(match_date) AS kickoff"
    )
    team_groups = SkewAwareGroups(appearances, "team_id")
    with_adjacent_kickoffs = team_groups.scan(
        appearances.select("team_id", "match_id", "kickoff"),
        ["kickoff", "match_id"],
        earlier=lag_value("kickoff"),
        later=lead_value("kickoff"),
    )
    # A window's match count is the running count at its end minus the running count at its start.
    events = with_adjacent_kickoffs.selectExpr(
        "team_id",
        "match_id",
        f"{floor_units('kickoff - earlier', SECOND)} AS rest_seconds",
        f"coalesce(least(kickoff - earlier, later - kickoff) < {DAY}, false) AS clash",
        f"""stack(3, kickoff - {_CONGESTION_WINDOW}, 0, -1, kickoff, 0, 1, kickoff, 1, 0)
            AS (moment, is_match, sign)""",
    )
    running_counts = team_groups.scan(
        events, ["moment", "is_match", "match_id"], before=running_sum("is_match")
    )
    return running_counts.groupBy("team_id", "match_id").agg(
        *aliased_columns(
            rest_seconds="max(rest_seconds)",
            matches_in_14_days="sum(sign * before)",
            clash="bool_or(clash)",
        )
    )


def fixture_previews(matches: DataFrame, form_length: int = FORM_LENGTH) -> DataFrame:
    """Return both teams' recent form and last meeting as of each unplayed fixture's kick-off."""
    eligible_matches = matches.filter(
        f"{HAS_TWO_TEAMS} AND {is_in('match_status', (FINISHED, *UPCOMING))}"
    )
    timeline = unpivot_sides(
        eligible_matches, *MATCH_ORDER, f"{IS_FINISHED} AS is_result"
    )
    return _recent_form(timeline, form_length).join(
        _last_meetings(timeline), "match_id"
    )


def _recent_form(timeline: DataFrame, form_length: int) -> DataFrame:
    events = timeline.select("team_id", *_TIMELINE_ORDER, "is_home", "points")
    team_groups = SkewAwareGroups(events, "team_id")
    results = events.filter("is_result")
    results_with_form = team_groups.scan(
        results, MATCH_ORDER, form=trailing_values("points", form_length)
    )
    combined = results_with_form.unionByName(
        events.filter("NOT is_result"), allowMissingColumns=True
    )
    fixtures = team_groups.scan(
        combined, _TIMELINE_ORDER, known=last_non_null("form")
    ).filter("NOT is_result")
    metrics = {
        "recent": "array_size(known)",
        "points": "aggregate(known, 0, (total, amount) -> total + amount)",
    }
    agg_exprs = {
        f"{venue}_{name}": f"coalesce(max({expr}) FILTER (WHERE {condition}), 0)"
        for venue, condition in (("home", "is_home"), ("away", "NOT is_home"))
        for name, expr in metrics.items()
    }
    return fixtures.groupBy("match_id").agg(*aliased_columns(**agg_exprs))


def _last_meetings(timeline: DataFrame) -> DataFrame:
    pair_key = ("team_id", "opponent_id")
    meetings = timeline.filter("team_id < opponent_id").select(
        *pair_key, *_TIMELINE_ORDER
    )
    with_last_meeting = SkewAwareGroups(meetings, *pair_key).scan(
        meetings,
        _TIMELINE_ORDER,
        last_meeting_id=last_non_null("if(is_result, match_id, NULL)"),
    )
    return with_last_meeting.filter("NOT is_result").select(
        "match_id", "last_meeting_id"
    )
