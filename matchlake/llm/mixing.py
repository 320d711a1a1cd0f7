"""Mix sources to target weights with token-level precision, without truncating documents.

Each source meets its target with full passes over its documents plus one partial pass. The partial
pass is a subset-sum problem over the histogram of document lengths: a bounded knapsack decides how
many documents of each length to select, and a seeded hash decides which ones. A source with n tokens
has at most sqrt(2n) distinct lengths, so the solver's input stays small even for large sources.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.llm.rows import (
    join_with_row_number,
    prefix_input_columns,
    restore_input_columns,
)
from matchlake.operators.skew import null_safe_lookup_join
from matchlake.scratch import materialize
from matchlake.session import get_shuffle_partitions

# Number of words, delimited by ASCII whitespace.
WORD_COUNT = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"

# Tokens of each budget reserved for the knapsack solver. Its DP table has about this many cells.
_KNAPSACK_TOKENS = 1 << 18


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_passes: int = 1,
    size: str = WORD_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Add the per-document ``size`` and ``copies`` and per-source ``source_size`` and ``target``.

    The budget is allocated to sources by weight. Each target is capped at ``max_passes`` times the
    source size, and the excess is redistributed to the other sources by weight. A source contributes
    its target rounded to a whole token, or the closest lower total that its documents allow.

    Null is treated as a separate source. Sources with no tokens or no positive weight contribute
    nothing. Null and empty texts have size 0 and are only included in full passes. Duplicate rows
    count as separate documents, and empty input returns no rows. The plan is independent of the
    input partitioning.

    Args:
        docs: Documents with a ``source`` column.
        weights_df: Rows of ``source`` and ``weight``. Weights for the same source are summed.
        budget_share: Size of the mix as a multiple of the total input size.
        max_passes: Maximum number of copies of any document.
        size: SQL expression for a document's token count. Null and negative values count as 0.
        seed: Seed for sampling the documents in the partial pass.
    """
    if budget_share < 0 or max_passes < 1:
        raise ValueError("A mix needs a budget of at least 0 and at least one pass")
    # Bucket the sampling hash by range (`lane`) to avoid skew on very common document lengths.
    bucket_width = 2**62 // get_shuffle_partitions(docs.sparkSession) + 1
    prefixed_df = prefix_input_columns(
        docs,
        source="string(source)",
        size=f"greatest(bigint({size}), 0)",
        draw=f"shiftrightunsigned(xxhash64({seed}, doc_id, text), 2)",
    ).select("*", *aliased_columns(lane=f"draw div {bucket_width}"))
    length_keys = ["source", "size"]
    bucket_keys = ["source", "size", "lane"]
    bucket_counts_df = materialize(
        prefixed_df.groupBy(*bucket_keys).agg(*aliased_columns(documents="count(*)"))
    )
    length_counts_df = bucket_counts_df.groupBy(*length_keys).agg(
        *aliased_columns(documents="sum(documents)")
    )
    targets_df = _compute_source_targets(
        bucket_counts_df, weights_df, budget_share, max_passes
    )

    def assign_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        sizes = histogram["size"].to_numpy()
        counts = histogram["documents"].to_numpy()
        quotas = fit_budget(sizes, counts, histogram["remainder"][0].as_py(), seed)
        return histogram.append_column("quota", pa.array(quotas))

    budgets_df = null_safe_lookup_join(length_counts_df, targets_df, ["source"])
    quotas_df = budgets_df.groupBy("source").applyInArrow(
        assign_quotas, f"{budgets_df.schema.toDDL()}, quota BIGINT"
    )
    offset_expr = (
        "sum(documents) OVER (PARTITION BY source, size ORDER BY lane) - documents"
    )
    bucket_quotas_df = null_safe_lookup_join(
        bucket_counts_df.select(*bucket_keys, *aliased_columns(earlier=offset_expr)),
        quotas_df,
        length_keys,
    )
    return restore_input_columns(
        join_with_row_number(
            prefixed_df, bucket_quotas_df, bucket_keys, order=["draw"]
        ),
        size="size",
        source_size="source_size",
        target="target",
        copies="int(passes + if(earlier + turn < quota, 1, 0))",
    )


def mix_documents(
    docs: DataFrame, weights_df: DataFrame, size: str = WORD_COUNT, **options: float
) -> DataFrame:
    """Return each input row unchanged, once per copy that :func:`plan_mix` assigns to it."""
    prefixed_df = prefix_input_columns(
        docs, doc_id="doc_id", text="text", source="source", size=size
    )
    plan_df = plan_mix(prefixed_df, weights_df, size="size", **options)
    return restore_input_columns(
        plan_df.selectExpr("*", "explode(array_repeat(0, copies))")
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select to fill ``budget`` tokens.

    ``sizes`` must be ascending. All but the last ``_KNAPSACK_TOKENS`` are allocated proportionally
    across lengths, which preserves the source's length distribution. The knapsack solver then fills
    the remaining budget from the unselected documents.
    """
    selected = np.zeros_like(counts)
    total_tokens = int(sizes @ counts)
    bulk_budget = max(budget - _KNAPSACK_TOKENS, 0)
    cumulative_tokens = selected_tokens = 0
    # Process the longest documents first, so that shorter ones make up the rounding shortfall.
    for index in np.flatnonzero(sizes)[::-1]:
        size = int(sizes[index])
        count = int(counts[index])
        cumulative_tokens += size * count
        selected[index] = min(
            count,
            (cumulative_tokens * bulk_budget // total_tokens - selected_tokens) // size,
        )
        selected_tokens += size * int(selected[index])
    return selected + _bounded_knapsack(
        sizes, counts - selected, budget - selected_tokens, seed
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the quantity of each size, up to its count, that maximizes the total within budget."""
    # Binary splitting: items of 1, 2, 4, ... documents can sum to any quantity up to the count.
    items = []
    for index in np.flatnonzero(sizes):
        remaining = int(min(counts[index], budget // sizes[index]))
        multiplier = 1
        while remaining:
            items.append((index, min(multiplier, remaining)))
            remaining = remaining - min(multiplier, remaining)
            multiplier = multiplier * 2
    items = [items[i] for i in np.random.default_rng(abs(seed)).permutation(len(items))]

    reachable = np.arange(budget + 1) == 0
    backpointers = np.zeros(budget + 1, np.int32)
    for item_index, (index, num_docs) in enumerate(items):
        if reachable[budget]:
            break
        tokens = sizes[index] * num_docs
        new_sums = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_sums], backpointers[new_sums] = True, item_index

    selected = np.zeros_like(counts)
    remaining_tokens = np.flatnonzero(reachable)[-1]
    while remaining_tokens:
        index, num_docs = items[backpointers[remaining_tokens]]
        selected[index] += num_docs
        remaining_tokens -= sizes[index] * num_docs
    return selected


def _compute_source_targets(
    bucket_counts_df: DataFrame,
    weights_df: DataFrame,
    budget_share: float,
    max_passes: int,
) -> DataFrame:
    """Compute each source's size and target, split into full ``passes`` and a ``remainder``."""
    sizes_df = bucket_counts_df.groupBy("source").agg(
        *aliased_columns(source_size="sum(size * documents)")
    )
    total_weights_df = weights_df.groupBy(
        *aliased_columns(source="string(source)")
    ).agg(*aliased_columns(weight="sum(weight)"))
    sources_df = materialize(
        null_safe_lookup_join(sizes_df, total_weights_df, ["source"]).select(
            "source",
            "source_size",
            *aliased_columns(
                weight="greatest(double(weight), 0)", cap=f"source_size * {max_passes}"
            ),
        )
    )
    tokens_per_weight = _tokens_per_weight(sources_df, budget_share)
    target_tokens_expr = "bigint(round(target))"
    return sources_df.select(
        "source",
        "source_size",
        *aliased_columns(target=f"least(weight * {tokens_per_weight!r}D, cap)"),
    ).select(
        "*",
        *aliased_columns(
            passes=f"{target_tokens_expr} div greatest(source_size, 1)",
            remainder=f"{target_tokens_expr} % greatest(source_size, 1)",
        ),
    )


def _tokens_per_weight(sources_df: DataFrame, budget_share: float) -> float:
    """Compute tokens per unit of weight by water-filling, redistributing capped sources' excess."""
    level = 0.0
    while True:
        is_capped = f"weight * {level!r}D > cap"
        remaining_budget = f"sum(source_size) * {float(budget_share)!r}D - sum(if({is_capped}, cap, 0))"
        next_level = sources_df.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level
