"""Finding license notices and paragraphs in texts, in built-in functions only.

A text is read as shingles of two words and cut into overlapping windows of them. A window that
agrees with a window of a template in a band of MinHashes retrieves that template. The words around
it are then verified exactly: they must contain enough of the template's shingles.

Windows must be no longer than what they look for, so short and long templates have a scale each.
Templates are windowed at every offset, so a verbatim copy always collides. For an edited copy, the
number of bands is chosen to keep the chance of a miss below a given bound.

The index of the templates is broadcast in parts of bounded size. Of the texts, only the few
retrieved stretches are shuffled.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, lit, struct

from matchlake.functions.columns import aliased_columns
from matchlake.llm.license_templates import TEMPLATES, Template
from matchlake.llm.rows import TEXT_HASH

_WORDS_EXPR = r"array_remove(split(lower(coalesce(text, '')), r'[^\pL\pM\pN]+'), '')"
_HASHES_PER_BAND = 3
_INDEX_ROWS = 2_000_000


@dataclass(frozen=True)
class WindowConfig:
    """Windows of ``width`` shingles, which start every ``stride`` shingles of a text."""

    width: int
    stride: int

    def similarity(self, shingles: int, containment: float) -> float:
        """The Jaccard similarity that some window of a copy is sure to reach with the template.

        This is for a template of distinct shingles, all but ``containment`` of which may have been
        replaced: at worst they are spread evenly over the disjoint windows within the copy.
        """
        windows = (shingles - self.stride + 1) // self.width
        replaced = math.floor(round((1 - containment) * shingles, 9))
        lost = min(replaced // windows, self.width) if windows > 0 else self.width
        return (self.width - lost) / (self.width + lost)


# Wider windows retrieve fewer wrong templates, so they are used wherever they are similar enough.
_WIDE = WindowConfig(8, 4)
_NARROW = WindowConfig(2, 1)
_WIDE_SIMILARITY = 0.6


def min_lsh_bands(similarity: float, miss_chance: float) -> int:
    """The fewest bands in none of which two such windows agree with at most ``miss_chance``."""
    if similarity <= 0:
        raise ValueError(
            "A template is too short, or the containment too low, to be retrieved"
        )
    band_differs = 1 - similarity**_HASHES_PER_BAND
    return math.ceil(math.log(miss_chance, band_differs)) if band_differs else 1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.85,
    miss_chance: float = 0.001,
) -> DataFrame:
    """One row for each document and each template that it holds, with its best occurrence.

    The columns are ``doc_id``, ``text_hash``, ``license``, ``form``, ``containment`` (the share of
    the template's distinct shingles), ``first_word`` and ``end_word`` (from 0), and ``is_best``.
    That is false where an overlapping match shares more shingles, as among the GNU headers.
    It is decided for each occurrence. A beaten one beats no other, and is returned only if all
    occurrences of its template are beaten.

    Case, punctuation and line breaks play no part. Null and empty texts hold nothing. Null ids are
    reported as null, repeated rows once, and of equally good occurrences the first. Columns other
    than ``doc_id`` and ``text`` are ignored, and an empty table gives no rows.

    Args:
        docs: The documents.
        templates: At least one wording to look for, each of three words or more.
        min_containment: The share of a template's shingles that must occur close together. The
            default demands all of a short notice, in which one word may be the version.
        miss_chance: The bound on the chance that the bands miss a copy with replaced words.
    """
    if not templates:
        raise ValueError("There is no template to look for")
    listed = (
        struct(*map(lit, (number, *each))) for number, each in enumerate(templates)
    )
    catalog = (
        docs.sparkSession.tvf.inline(array(*listed))
        .toDF("template", *Template._fields)
        .select("template", "license", "form", *aliased_columns(words=_WORDS_EXPR))
        .select("*", *aliased_columns(length="size(words) - 1"))
    )
    texts = docs.select(
        "doc_id", *aliased_columns(text_hash=TEXT_HASH, words=_WORDS_EXPR)
    )
    lengths = dict(catalog.select("template", "length").collect())
    retrieved = (
        _find_candidates(
            texts, catalog.filter(col("template").isin(numbers)), scale, bands
        )
        for numbers, scale, bands in _plan_index_partitions(
            lengths, min_containment, miss_chance
        )
    )
    stretches = functools.reduce(DataFrame.union, retrieved).distinct()
    matches = _verify_candidates(stretches, catalog).filter(
        f"containment >= {min_containment}"
    )
    return _best_matches(_locate(matches))


def _plan_index_partitions(
    lengths: dict[int, int], containment: float, miss_chance: float
) -> Iterator[tuple[list[int], WindowConfig, int]]:
    """The templates, the scale and the bands of each index of about ``_INDEX_ROWS`` at most."""
    wide = [
        n
        for n in lengths
        if _WIDE.similarity(lengths[n], containment) >= _WIDE_SIMILARITY
    ]
    for scale, members in ((_WIDE, wide), (_NARROW, sorted(lengths.keys() - wide))):
        similarities = (
            scale.similarity(lengths[number], containment) for number in members
        )
        bands = min_lsh_bands(min(similarities, default=1), miss_chance)
        filled = dict(
            zip(members, itertools.accumulate(lengths[n] * bands for n in members))
        )
        for _, part in itertools.groupby(
            members, key=lambda n: filled[n] // _INDEX_ROWS
        ):
            yield list(part), scale, bands


def _find_candidates(
    texts: DataFrame, templates: DataFrame, scale: WindowConfig, bands: int
) -> DataFrame:
    """For each collision, the stretch of ``words`` in which the template would lie."""
    index = _band_keys(templates, WindowConfig(scale.width, 1), bands).selectExpr(
        "band_key",
        "template",
        "length",
        "place AS template_place",
        "length div 4 + 1 AS slack",
    )
    # Starts are rounded, so that the many collisions of one copy give the same stretch.
    start = "int(greatest(((place - template_place) div slack - 1) * slack, 0))"
    return (
        _band_keys(texts, scale, bands)
        .join(broadcast(index), "band_key")
        .select("*", *aliased_columns(start=start))
        .select(
            "doc_id",
            "text_hash",
            "template",
            "start",
            *aliased_columns(
                words="slice(words, start + 1, int(length + 1 + 3 * slack))"
            ),
        )
    )


def _band_keys(texts: DataFrame, scale: WindowConfig, bands: int) -> DataFrame:
    """A row for each band of the window at each ``place``, with the hash of its MinHashes."""
    hashes = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1)))"
    last_place = f"size(words) - 1 - {scale.width}"
    places = f"if({last_place} < 0, array(), sequence(0, {last_place}, {scale.stride}))"
    window = {f"shingle_{k}": f"hashes[place + {k}]" for k in range(scale.width)}
    minima = [
        "least("
        + ", ".join(f"xxhash64({name}, band + {row * bands})" for name in window)
        + ")"
        for row in range(_HASHES_PER_BAND)
    ]
    return (
        texts.select("*", *aliased_columns(hashes=hashes))
        .select("*", *aliased_columns(place=f"explode({places})"))
        .select(*texts.columns, "place", *aliased_columns(**window))
        .select("*", *aliased_columns(band=f"explode(sequence(0, {bands - 1}))"))
        .select(
            *texts.columns,
            "place",
            *aliased_columns(band_key=f"xxhash64({', '.join(minima)})"),
        )
    )


def _verify_candidates(stretches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each stretch with its template, shingle by shingle and as text."""
    shingles = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    wanted = catalog.select(
        "template", "license", "form", *aliased_columns(wanted=shingles)
    )
    return (
        stretches.join(wanted, "template")
        .select("*", *aliased_columns(found=shingles))
        .select("*", *aliased_columns(shared="size(array_intersect(wanted, found))"))
        .select(
            "*", *aliased_columns(containment="shared / size(array_distinct(wanted))")
        )
    )


def _locate(matches: DataFrame) -> DataFrame:
    """The shortest run of each stretch that holds all the shingles it shares with the template.

    This keeps an occurrence out of a like wording beside it. Runs count as no shorter than their
    template, whose first or last shingle may also stand inside it.
    """
    places = (
        "transform(found, (shingle, i) -> if(array_contains(wanted, shingle), i, NULL))"
    )
    # A run must reach the first use of every shingle, and the next use of each that it leaves out.
    first_uses = "array_max(transform(places, i -> array_position(found, found[i])))"
    next_use = (
        "i + 1 + nullif(array_position(slice(found, i + 2, size(found)), found[i]), 0)"
    )
    ends = f"array_prepend(transform(places, i -> coalesce({next_use}, {2**32})), {first_uses})"
    width = "greatest(array_max(slice(ends, 1, n + 1)) - i, size(wanted))"
    runs = f"transform(slice(places, 1, size(ends)), (i, n) -> struct({width} AS width, i AS at))"
    last = "array_max(filter(places, i -> i < run.at + run.width))"
    return (
        matches.select("*", *aliased_columns(places=f"array_compact({places})"))
        .select("*", *aliased_columns(ends=ends))
        .select("*", *aliased_columns(run=f"array_min({runs})"))
        .select(
            "*",
            *aliased_columns(
                first_word="start + run.at", end_word=f"start + {last} + 2"
            ),
        )
    )


def _best_matches(matches: DataFrame) -> DataFrame:
    """The best occurrence of each template, among those that survive if there are any.

    Each chain of overlapping occurrences is settled on its own, from the best to the worst. One
    that is beaten beats no other, as it may be pieced together from the wordings on either side.
    """
    in_order = "PARTITION BY doc_id, text_hash ORDER BY first_word"
    reached = f"max(end_word) OVER ({in_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    match = (
        "struct((-shared, -containment) AS loss, end_word - first_word AS width, template,"
        " license, form, containment, first_word, end_word)"
    )
    overlap = "other.first_word < one.end_word AND one.first_word < other.end_word"
    better = "(other.loss < one.loss OR other.template = one.template)"
    settle = f"if(exists(kept, other -> {overlap} AND {better}), kept, array_append(kept, one))"
    rank = "(NOT is_best, one.loss, one.first_word, one.end_word)"
    return (
        matches.select("*", *aliased_columns(opens=f"first_word >= {reached}"))
        .select("*", *aliased_columns(chain=f"count_if(opens) OVER ({in_order})"))
        .groupBy("doc_id", "text_hash", "chain")
        .agg(*aliased_columns(matches=f"sort_array(collect_set({match}))"))
        .select(
            "*",
            *aliased_columns(
                left=f"reduce(matches, slice(matches, 1, 0), (kept, one) -> {settle})"
            ),
        )
        .select("*", *aliased_columns(one="explode(matches)"))
        .select("*", *aliased_columns(is_best="array_contains(left, one)"))
        .groupBy("doc_id", "text_hash", "one.template")
        .agg(*aliased_columns(best=f"min_by(one, {rank})", is_best="any(is_best)"))
        .select("doc_id", "text_hash", "best.*", "is_best")
        .drop("loss", "width", "template")
    )
