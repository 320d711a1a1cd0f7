"""Test source mixing against exact fractional targets and an exhaustive subset-sum reference."""

import itertools
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.mixing import fit_budget, mix_documents, plan_mix
from matchlake.llm.queries import source_mix
from matchlake.llm.recipe import MIX_OPTIONS, assign_source_weights
from tests.builders import frame, read_records, collect_sorted_rows
from tests.llm.texts import ascii_words, make_edge_case_records, documents


def max_subset_sum(sizes, budget):
    reachable_sums = 1
    for size in sizes:
        reachable_sums |= reachable_sums << size
    return (reachable_sums & (2 << budget) - 1).bit_length() - 1


def allocate_source_targets(totals):
    """Allocate the budget by the recipe's weights, redistributing any excess from capped sources."""
    names = sorted(totals, key=lambda name: (name is None, name))
    weights = dict(zip(names, itertools.cycle((3, 1, 2))))
    targets, excess = dict.fromkeys(names, 0), Fraction(3, 2) * sum(totals.values())
    while excess:
        below_cap = [name for name in names if targets[name] < 2 * totals[name]]
        for name in below_cap:
            targets[name] += (
                excess * weights[name] / sum(weights[other] for other in below_cap)
            )
        excess = sum(max(targets[name] - 2 * totals[name], 0) for name in names)
        targets = {name: min(targets[name], 2 * totals[name]) for name in names}
    return targets


def assert_valid_mix_plan(plan_rows, records):
    """Validate (doc_id, source, size, source_size, target, copies) rows against the input records."""
    expected_sizes = Counter(
        (doc_id, source, len(ascii_words(text))) for doc_id, text, _, source in records
    )
    assert Counter(row[:3] for row in plan_rows) == expected_sizes
    rows_by_source = {
        source: [r for r in plan_rows if r[1] == source]
        for _, source, _ in expected_sizes
    }
    totals = {
        source: sum(row[2] for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in allocate_source_targets(totals).items():
        rows, (passes, remainder) = rows_by_source[source], divmod(
            int(target + 0.5), totals[source]
        )
        assert all(
            row[3:5] == (totals[source], pytest.approx(float(target))) for row in rows
        )
        assert {row[5] for row in rows} <= {passes, min(passes + 1, 2)}
        extra_size = sum(row[2] * (row[5] - passes) for row in rows)
        assert extra_size == max_subset_sum([row[2] for row in rows], remainder)


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 9), min_size=1), st.floats(0, 1)
)
@settings(max_examples=300, deadline=None, database=None)
def test_knapsack_finds_optimal_sum(counts_by_size, budget_share):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    budget = int(budget_share * (sizes @ counts))
    selected_counts = fit_budget(sizes, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == max_subset_sum(
        np.repeat(sizes, counts).tolist(), budget
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    sizes = np.arange(5, 20_000)
    counts = 10**9 // sizes
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 1 / 3, atol=0.001)


def test_mixes_edge_case_rows(awkward_docs):
    weights = assign_source_weights(awkward_docs)
    assert collect_sorted_rows(weights) == [(None, 3), ("B", 3), ("a", 1), ("é", 2)]
    columns = "doc_id", "source", "size", "source_size", "target", "copies"
    plan_rows = collect_sorted_rows(
        plan_mix(awkward_docs, weights, **MIX_OPTIONS), *columns
    )
    assert_valid_mix_plan(plan_rows, make_edge_case_records())

    mixed_df = mix_documents(awkward_docs, weights, **MIX_OPTIONS)
    assert mixed_df.dtypes == awkward_docs.dtypes
    assert collect_sorted_rows(mixed_df, "doc_id", "source") == [
        row[:2] for row in plan_rows for _ in range(row[5])
    ]


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark, configure):
    docs = documents(
        spark, [(n, "a b c", None, "hot") for n in range(300)] + [(-1, "a")]
    )
    weights = frame(
        spark, "source STRING, weight DOUBLE", [("hot", 1.0), ("absent", 5.0)]
    )

    def sample_doc_ids(df, seed):
        return collect_sorted_rows(
            mix_documents(df, weights, budget_share=1 / 3, seed=seed), "doc_id"
        )

    sampled_ids = sample_doc_ids(docs, 1)
    configure({"spark.sql.shuffle.partitions": 3})
    assert len(sampled_ids) == 100 and (-1,) not in sampled_ids
    assert (
        sampled_ids == sample_doc_ids(docs.repartition(7), 1) != sample_doc_ids(docs, 2)
    )


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    plan_df = plan_mix(docs, assign_source_weights(docs), **MIX_OPTIONS)
    assert collect_sorted_rows(plan_df, "target", "copies") == [(0, 0)] * len(texts)


def test_sample_corpus_matches_reference(spark, sample):
    records = [tuple(row.values())[:4] for row in read_records(sample, "documents")]
    columns = "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    plan_rows = collect_sorted_rows(source_mix(spark, sample), *columns)
    assert_valid_mix_plan(plan_rows, records)
    assert all(row[6] == row[2] * row[5] for row in plan_rows)
