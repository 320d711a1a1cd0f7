"""Track changes to matches and teams across snapshots.

Documents are processed in arrival order (``snapshot_ts``, then ``pos``), and redelivered rows are
deduplicated. Values are compared using exact, null-safe equality.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from matchlake.functions.columns import timestamp_literal, aliased_columns
from matchlake.functions.documents import FLAT_COLUMNS, flat_column_exprs
from matchlake.functions.scoring import FINISHED, goals
from matchlake.functions.times import SECOND, parse_timestamp, micros_between
from matchlake.operators.merge import top_n_per_key
from matchlake.operators.ordered import (
    SkewAwareGroups,
    lead_value,
    group_size,
    position,
    lag_value,
)
from matchlake.plans.documents import (
    POSITION_COLUMNS,
    extract_teams,
    filter_by_competition,
    with_arrival,
)
from matchlake.plans.gold import RESULT_COLUMNS
from matchlake.plans.results import (
    STANDINGS_AGGREGATES,
    STANDINGS_ORDER,
    get_result_sides,
)
from matchlake.scratch import materialize
from matchlake.sources.layer import Layer

_SIDES_AND_SCORE = ("home_team_id", "away_team_id", "full_time_home", "full_time_away")

# Fields tracked in the change log for downstream consumers.
_LOGGED_FIELDS = {
    "status": "status",
    "utc_date": "utc_date",
    **{
        name: FLAT_COLUMNS[name]
        for name in (
            "matchday",
            "stage",
            "winner",
            "referee_primary_id",
            *_SIDES_AND_SCORE,
        )
    },
}


def _match_states(documents: DataFrame, *fields: str) -> DataFrame:
    return filter_by_competition(documents, None).selectExpr(
        "match_id", *POSITION_COLUMNS, f"struct({', '.join(fields)}) AS state"
    )


def _filter_state_changes(states: DataFrame) -> DataFrame:
    """Keep each match's first row and its ``state`` changes, with the previous row as ``before``."""
    match_groups = SkewAwareGroups(states, "match_id")
    with_previous = match_groups.scan(
        match_groups.distinct(states),
        POSITION_COLUMNS,
        before=lag_value("struct(snapshot_ts, state)"),
    )
    return with_previous.filter("NOT state <=> before.state")


def _build_scd2_versions(
    states: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state`` into numbered SCD Type 2 versions."""
    groups = SkewAwareGroups(states, key)
    version_starts = groups.scan(
        groups.distinct(states),
        order_by,
        number=position(),
        size=group_size(),
        before=lag_value("state"),
    ).filter("NOT state <=> before")
    versions = groups.scan(
        version_starts.drop("before"),
        order_by,
        version=position(),
        after=lead_value("struct(number, snapshot_ts)"),
    )
    return versions.selectExpr(
        key,
        "int(version) AS version",
        "state.*",
        "coalesce(after.number, size + 1) - number AS sightings",
        "snapshot_ts AS valid_from",
        "after.snapshot_ts AS valid_to",
    )


def match_history(documents: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each match's status, kick-off time, teams and score."""
    states = _match_states(
        documents, "status", "utc_date", *flat_column_exprs(*_SIDES_AND_SCORE)
    )
    return _build_scd2_versions(states, "match_id", POSITION_COLUMNS)


def publish_match_history(documents: DataFrame, location: str) -> DataFrame:
    """Overwrite the match history table at ``location`` and read it back."""
    history = match_history(documents)
    layer = Layer(documents.sparkSession, location, {"match_history": history.schema})
    return layer.update(lambda draft: draft.replace("match_history", history)).read(
        "match_history"
    )


def team_name_history(documents: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each team's name."""
    states = extract_teams(with_arrival(documents)).selectExpr(
        "team_id", *POSITION_COLUMNS, "is_home", "struct(team_name) AS state"
    )
    return _build_scd2_versions(states, "team_id", [*POSITION_COLUMNS, "is_home DESC"])


def change_log(documents: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive documents of a match."""
    states = _match_states(
        documents, *(f"{expr} AS {name}" for name, expr in _LOGGED_FIELDS.items())
    )
    stack_args = ", ".join(
        f"'{name}', string(before.state.{name}), string(state.{name})"
        for name in _LOGGED_FIELDS
    )
    stack_expr = f"stack({len(_LOGGED_FIELDS)}, {stack_args})"
    unpivoted = (
        _filter_state_changes(states)
        .filter("before IS NOT NULL")
        .selectExpr("*", f"{stack_expr} AS (field_name, old_value, new_value)")
    )
    return unpivoted.filter("NOT old_value <=> new_value").select(
        *POSITION_COLUMNS, "field_name", "match_id", "old_value", "new_value"
    )


def status_transitions(documents: DataFrame) -> DataFrame:
    """Compute the frequency and mean time between snapshots for each match status transition."""
    gap_micros = micros_between("before.snapshot_ts", "snapshot_ts")
    transitions = (
        _filter_state_changes(_match_states(documents, "status"))
        .filter("before IS NOT NULL")
        .groupBy(
            *aliased_columns(
                from_status="before.state.status", to_status="state.status"
            )
        )
        .agg(
            *aliased_columns(
                transitions="count(*)",
                matches="count(DISTINCT match_id)",
                mean_gap_seconds=f"avg({gap_micros} / {SECOND})",
            )
        )
    )
    # The aggregation leaves one row per status pair, so this window is small.
    share_expr = (
        "transitions / sum(transitions) OVER (PARTITION BY from_status) AS share"
    )
    return transitions.selectExpr(
        "from_status",
        "to_status",
        "transitions",
        "matches",
        share_expr,
        "mean_gap_seconds",
    )


def score_corrections(documents: DataFrame) -> DataFrame:
    """Find matches whose score changed after they finished, and flag changed outcomes."""
    scores = _match_states(
        documents.filter(f"status = '{FINISHED}'"),
        f"{goals('score.full_time.home')} AS home",
        f"{goals('score.full_time.away')} AS away",
    )
    score_version = f"struct({', '.join(POSITION_COLUMNS)}, state.home, state.away)"
    corrected = (
        _filter_state_changes(scores)
        .groupBy("match_id")
        .agg(
            *aliased_columns(
                corrections="count(before)",
                earliest=f"min({score_version})",
                latest=f"max({score_version})",
            )
        )
        .filter("corrections > 0")
    )
    return corrected.selectExpr(
        "match_id",
        "corrections",
        "int(earliest.home) AS first_home",
        "int(earliest.away) AS first_away",
        "int(latest.home) AS last_home",
        "int(latest.away) AS last_away",
        "latest.snapshot_ts AS last_corrected_at",
        "sign(earliest.home - earliest.away) <> sign(latest.home - latest.away) AS outcome_changed",
    )


def stale_overwrites(documents: DataFrame) -> DataFrame:
    """Find matches whose last document to arrive has an older ``last_updated`` than a prior one."""
    versions = filter_by_competition(documents, None).selectExpr(
        "match_id",
        *POSITION_COLUMNS,
        "status",
        f"{parse_timestamp('last_updated')} AS updated",
    )
    latest_versions = versions.groupBy("match_id").agg(
        *aliased_columns(
            kept="max(struct(snapshot_ts, pos, updated, status))",
            freshest="max(struct(updated, snapshot_ts, pos, status))",
        )
    )
    columns = {
        f"{prefix}_{name}": f"{prefix}.{field}"
        for prefix in ("kept", "freshest")
        for name, field in (
            ("snapshot_ts", "snapshot_ts"),
            ("last_updated", "updated"),
            ("status", "status"),
        )
    }
    return latest_versions.filter("kept.updated < freshest.updated").select(
        "match_id", *aliased_columns(**columns)
    )


def standings_as_of(
    matches: DataFrame, documents: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Compute point-in-time standings across all competitions for each of ``timestamps``.

    Each match uses its latest document as of the timestamp, falling back to its stored row. Each
    version is tagged with the range of timestamps it is valid for, so only team totals need to be
    exploded per timestamp.
    """
    timestamp_array = (
        f"array({', '.join(timestamp_literal(ts) for ts in sorted(set(timestamps)))})"
    )
    updates = filter_by_competition(documents, None).selectExpr(
        *flat_column_exprs("match_id", *RESULT_COLUMNS),
        *POSITION_COLUMNS,
        f"size(filter({timestamp_array}, moment -> moment < snapshot_ts)) AS since",
    )
    latest = top_n_per_key(
        updates,
        ["match_id", "since"],
        [f"{c} DESC" for c in POSITION_COLUMNS],
        1,
        "is_new",
    )
    stored = matches.selectExpr(
        "match_id", *RESULT_COLUMNS, "0 AS since", "0 AS is_new"
    )
    # Updates are deduplicated to at most one per match and timestamp, so this window is small.
    until_expr = f"lead(since, 1, size({timestamp_array})) OVER (PARTITION BY match_id ORDER BY since, is_new)"
    versions = stored.unionByName(latest.drop(*POSITION_COLUMNS)).selectExpr(
        "*", f"{until_expr} AS until"
    )
    standings = materialize(
        get_result_sides(versions.filter("since < until"), "since", "until")
        .groupBy("team_id", "since", "until")
        .agg(*aliased_columns(**STANDINGS_AGGREGATES))
        .selectExpr(
            "*", f"explode(slice({timestamp_array}, since + 1, until - since)) AS as_of"
        )
        .groupBy("as_of", "team_id")
        .agg(
            *aliased_columns(**{name: f"sum({name})" for name in STANDINGS_AGGREGATES})
        )
    )
    return SkewAwareGroups(standings, "as_of").rank(standings, STANDINGS_ORDER)
