"""An exact self-join on edit distance of at most two, without comparing all pairs.

Two texts within that distance become equal when up to two characters are deleted from each, so
they are joined on their deletion variants. Texts that share a variant are at most four edits
apart, which keeps false positives low however common a word like "United" is.

A long text has too many variants, so it is joined on coarser blocking keys that omit whole
segments. Texts in a large block are stripped of their common prefixes and suffixes, and the
remainders are keyed again. Neither step loses a matching pair.
"""

import itertools

from pyspark.sql import DataFrame

from matchlake.functions.columns import aliased_columns
from matchlake.operators.merge import union_all
from matchlake.operators.skew import HotKeys, null_safe_lookup_join, salted_join
from matchlake.scratch import materialize
from matchlake.session import get_shuffle_partitions

MAX_EDITS = 2

_MAX_SHORT_TEXT_LENGTH = 32
_NUM_SEGMENTS = 8
_CROWDED = 32
_GAP_COLUMNS = ("first_gap", "second_gap")


def find_similar_pairs(items: DataFrame) -> DataFrame:
    """Return id pairs ``a < b`` whose ``text`` is at most two edits apart, with the ``distance``.

    ``items`` must have a unique ``id`` and a ``text``. Texts are deduplicated before the search.
    """
    texts = materialize(
        items.groupBy("text").agg(
            *aliased_columns(text_id="min(id)", holders="count(*)")
        )
    )
    candidates = _find_candidate_pairs(_keys(texts)).distinct()
    for side in ("a", "b"):
        text_lookup = texts.selectExpr(f"text_id AS {side}", f"text AS text_{side}")
        candidates = null_safe_lookup_join(candidates, text_lookup, [side])
    fuzzy_pairs = candidates.selectExpr(
        "text_a", "text_b", f"levenshtein(text_a, text_b, {MAX_EDITS}) AS distance"
    ).filter("distance > 0")
    exact_pairs = texts.filter("holders > 1").select(
        *aliased_columns(text_a="text", text_b="text", distance="0")
    )
    return _expand_to_id_pairs(fuzzy_pairs.union(exact_pairs), items)


def _keys(texts: DataFrame) -> DataFrame:
    """Build join keys such that any two texts within two edits share at least one.

    Each iteration shortens the remaining texts to about a quarter of their length.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    key_dfs = []
    texts = texts.selectExpr("text_id", "0L AS scope", "text")
    while True:
        # Each text explodes into hundreds of rows, so repartition across all tasks first.
        texts = texts.repartition(num_partitions, "text_id")
        blocking_keys = _build_blocking_keys(
            texts.filter(f"length(text) > {_MAX_SHORT_TEXT_LENGTH - MAX_EDITS}")
        )
        large_blocks = materialize(_find_large_blocks(blocking_keys))
        key_dfs.append(
            _build_deletion_keys(
                texts.filter(f"length(text) <= {_MAX_SHORT_TEXT_LENGTH}")
            )
        )
        key_dfs.append(
            null_safe_lookup_join(
                blocking_keys.select("text_id", "key"),
                large_blocks,
                ["key"],
                "left_anti",
            )
        )
        if large_blocks.isEmpty():
            return union_all(key_dfs)
        texts = materialize(
            _strip_common_affixes(
                null_safe_lookup_join(blocking_keys, large_blocks, ["key"], "inner")
            )
        )


def _build_deletion_keys(texts: DataFrame) -> DataFrame:
    """Hash each text's variants with up to two deletions. Deleting past the end is a no-op."""
    return (
        texts.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
        .selectExpr("text_id", "scope", "i", "overlay(text, '', i, 1) AS rest")
        .selectExpr("*", "explode(sequence(i, length(rest) + 1)) AS j")
        .selectExpr("text_id", "xxhash64(scope, overlay(rest, '', j, 1)) AS key")
    )


def _build_blocking_keys(texts: DataFrame) -> DataFrame:
    """Hash each text with any two of its equal-length segments omitted, keeping those as gaps.

    Two edits affect at most two segments of the longer text of a pair, whose length is ``frame``.
    The substrings before, between and after those segments occur in both texts, with the middle
    one shifted by at most one character.
    """
    segment_choices = ", ".join(
        f"({i}, {j}, {shift})"
        for i, j in itertools.combinations(range(_NUM_SEGMENTS), 2)
        for shift in ((-1, 0, 1) if j > i + 1 else (0,))
    )

    def segment_offset(segment: str) -> str:
        return f"int(frame * ({segment}) div {_NUM_SEGMENTS})"

    def substring_expr(start: str, end: str) -> str:
        return f"substring(text, {start} + 1, {end} - {start})"

    # Adjacent segments form a single gap.
    gap_bounds = aliased_columns(
        a=segment_offset("i"),
        d=f"length(text) - frame + {segment_offset('j + 1')}",
        b=f"if(j = i + 1, d, {segment_offset('i + 1')} + shift)",
        c=f"if(j = i + 1, d, {segment_offset('j')} + shift)",
    )
    key_expr = f"xxhash64(scope, frame, i, j, left(text, a), {substring_expr('b', 'c')}, substring(text, d + 1))"
    gap_exprs = dict(
        zip(_GAP_COLUMNS, (substring_expr("a", "b"), substring_expr("c", "d")))
    )
    frame_lengths = f"sequence(length(text), length(text) + {MAX_EDITS})"
    return (
        texts.selectExpr("*", f"explode({frame_lengths}) AS frame")
        .selectExpr("*", f"inline(array({segment_choices})) AS (i, j, shift)")
        .select("*", *gap_bounds)
        .select("text_id", *aliased_columns(key=key_expr, **gap_exprs))
    )


def _find_large_blocks(blocking_keys: DataFrame) -> DataFrame:
    """Return the keys shared by many texts, with each gap's common prefix and suffix lengths."""

    def common_prefix_length(column: str) -> str:
        # The common prefix of the minimum and maximum strings is common to the whole group.
        min_max_chars = f"split(min({column}), ''), split(max({column}), '')"
        char_matches = f"array_append(zip_with({min_max_chars}, (x, y) -> x <=> y AND x <> ''), false)"
        return f"int(array_position({char_matches}, false) - 1)"

    affix_lengths = {}
    for gap in _GAP_COLUMNS:
        affix_lengths[f"{gap}_head"] = common_prefix_length(gap)
        max_suffix_length = f"min(length({gap})) - {common_prefix_length(gap)}"
        affix_lengths[f"{gap}_tail"] = (
            f"least({common_prefix_length(f'reverse({gap})')}, {max_suffix_length})"
        )
    large_block_keys = (
        blocking_keys.groupBy("key").count().filter(f"count > {_CROWDED}")
    )
    block_members = null_safe_lookup_join(
        blocking_keys, large_block_keys, ["key"], "left_semi"
    )
    return block_members.groupBy("key").agg(
        *aliased_columns(scope="xxhash64(min(text_id))", **affix_lengths)
    )


def _strip_common_affixes(block_members: DataFrame) -> DataFrame:
    """Strip each block's common prefixes and suffixes, preserving the edits between its texts."""
    stripped_gaps = (
        f"substring({gap}, {gap}_head + 1, length({gap}) - {gap}_head - {gap}_tail)"
        for gap in _GAP_COLUMNS
    )
    return block_members.selectExpr(
        "text_id", "scope", f"concat({', '.join(stripped_gaps)}) AS text"
    ).distinct()


def _find_candidate_pairs(keys: DataFrame) -> DataFrame:
    """Return pairs of texts that share a key, salting hot keys to spread them across tasks."""
    keys = materialize(keys.distinct())
    hot_keys = HotKeys(keys, ["key"], paired=True)
    left = keys.selectExpr("key", "text_id AS a")
    right = keys.selectExpr("key", "text_id AS b")
    return (
        salted_join(left, right, hot_keys, spread_by="b")
        .filter("a < b")
        .select("a", "b")
    )


def _expand_to_id_pairs(text_pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Expand text pairs into id pairs, salting very frequent texts to avoid skew."""
    hot_keys = HotKeys(items, ["text"], paired=True)
    pairs = text_pairs
    for side in ("a", "b"):
        item_ids = items.selectExpr("text", f"id AS {side}")
        pairs = pairs.withColumnRenamed(f"text_{side}", "text")
        pairs = salted_join(pairs, item_ids, hot_keys, spread_by=side).drop("text")
    return pairs.filter("distance > 0 OR a < b").select(
        *aliased_columns(a="least(a, b)", b="greatest(a, b)"), "distance"
    )
