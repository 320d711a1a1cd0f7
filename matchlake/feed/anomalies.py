"""Detect anomalous snapshots before they are loaded.

Four metrics are computed per snapshot. Each metric's baseline is fitted from its quantiles, which
are robust to outliers, and a snapshot is scored by how far its metrics deviate from those
baselines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.functions.documents import has_match_id
from matchlake.functions.scoring import FINISHED
from matchlake.operators.ordered import SkewAwareGroups, lag_value
from matchlake.plans.documents import POSITION_COLUMNS

ANOMALY_THRESHOLD = 3.5

# Fields expected in every document, whether or not the match has been played.
_EXPECTED_FIELDS = (
    "match_id",
    "utc_date",
    "last_updated",
    "status",
    "stage",
    "area.id",
    "competition.id",
    "season.id",
    "home_team.id",
    "home_team.name",
    "away_team.id",
    "away_team.name",
)
_MATCH_STATE_EXPR = "struct(status, utc_date, home_team.id AS home, away_team.id AS away, score.full_time)"

# Standard deviations between the median and the 10th or 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816


@dataclass(frozen=True)
class _Signal:
    """A snapshot metric, its minimum standard deviation, and whether low values are also anomalous."""

    value: str
    noise: str
    two_sided: bool = False


# Ratios over few documents are noisy, so the minimum deviation grows as the sample shrinks.
_SIGNALS = {
    "size": _Signal("ln(documents)", "0.25D", two_sided=True),
    "nulls": _Signal("null_share", "0.01D + 0.05D / sqrt(documents)"),
    "change": _Signal("change_share", "0.02D + 0.5D / sqrt(greatest(repeats, 1))"),
    "revisions": _Signal("revision_share", "0.02D + 0.5D / sqrt(greatest(settled, 1))"),
}


@dataclass(frozen=True)
class Baseline:
    """A metric's median and its estimated standard deviations below and above the median."""

    median: float
    below: float
    above: float


def compute_snapshot_metrics(documents: DataFrame) -> DataFrame:
    """Compute the document count, null rate and change rates for each snapshot.

    ``repeats`` counts documents for previously seen matches, and ``change_share`` is the fraction
    of those that differ from the match's previous document. A high change rate is normal on a
    matchday, but not for ``settled`` matches, whose previous status was finished;
    ``revision_share`` is the change rate for those matches.
    """
    null_count = " + ".join(f"int({field} IS NULL)" for field in _EXPECTED_FIELDS)
    states = documents.select(
        "match_id",
        *POSITION_COLUMNS,
        *aliased_columns(missing=null_count, state=_MATCH_STATE_EXPR),
    )
    match_groups = SkewAwareGroups(states, "match_id")
    with_previous = match_groups.scan(
        match_groups.distinct(states), POSITION_COLUMNS, before=lag_value("state")
    )
    is_repeat = f"{has_match_id()} AND before IS NOT NULL"
    was_finished = f"{is_repeat} AND before.status = '{FINISHED}'"
    return with_previous.groupBy("snapshot_ts").agg(
        *aliased_columns(
            documents="count(*)",
            null_share=f"avg(missing) / {len(_EXPECTED_FIELDS)}",
            repeats=f"count_if({is_repeat})",
            change_share=f"avg(int(state <> before)) FILTER (WHERE {is_repeat})",
            settled=f"count_if({was_finished})",
            revision_share=f"avg(int(state <> before)) FILTER (WHERE {was_finished})",
        )
    )


def fit_baselines(metrics: DataFrame) -> dict[str, Baseline]:
    """Fit a baseline for each metric that has non-null values."""
    quantile_exprs = {
        name: f"percentile_approx({signal.value}, array(0.1, 0.5, 0.9))"
        for name, signal in _SIGNALS.items()
    }
    quantiles = metrics.agg(*aliased_columns(**quantile_exprs)).first().asDict()
    return {
        name: _baseline_from_quantiles(*values)
        for name, values in quantiles.items()
        if values
    }


def _baseline_from_quantiles(p10: float, median: float, p90: float) -> Baseline:
    return Baseline(
        median, (median - p10) / _P90_Z_SCORE, (p90 - median) / _P90_Z_SCORE
    )


def flag_anomalies(
    metrics: DataFrame,
    baselines: dict[str, Baseline],
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Add robust z-scores, an anomaly flag and the metrics exceeding ``threshold`` to each snapshot.

    ``baselines`` may be fitted on other snapshots, such as those already loaded.
    """
    scores = {
        f"{name}_score": _anomaly_score(_SIGNALS[name], baselines.get(name))
        for name in _SIGNALS
    }
    reason_exprs = ", ".join(
        f"if({name}_score > {threshold}D, '{name}', NULL)" for name in _SIGNALS
    )
    return metrics.select("*", *aliased_columns(**scores)).select(
        "*",
        *aliased_columns(
            is_anomaly=f"greatest({', '.join(scores)}) > {threshold}D",
            reasons=f"nullif(concat_ws(', ', {reason_exprs}), '')",
        ),
    )


def _anomaly_score(signal: _Signal, baseline: Baseline | None) -> str:
    if baseline is None:
        return "0D"
    deviation = f"({signal.value} - {baseline.median}D)"
    upper_score = f"{deviation} / greatest({baseline.above}D, {signal.noise})"
    lower_score = (
        f"-{deviation} / greatest({baseline.below}D, {signal.noise})"
        if signal.two_sided
        else "0D"
    )
    return f"greatest({upper_score}, {lower_score}, 0D)"
