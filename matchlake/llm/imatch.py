"""I-Match fingerprints (Chowdhury et al., 2002; Kolcz et al., 2004), in built-in functions only.

The lexicon holds the terms whose inverse document frequency lies within a band: neither filler nor
noise. A signature is the hash of a text's sorted distinct terms from the lexicon. One changed term
changes it, so there are further signatures over random subsets of the lexicon, each of which
survives the edits that miss its subset. The subsets range from large, for short texts and small
edits, to tiny, for long texts and heavy edits. A fingerprint is all the signatures side by side.

A large group of near copies makes its own terms too common for the band, which then holds only the
words in which they differ. So a text with too few terms in the band is also signed from a secondary
lexicon, that of all terms outside it.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from matchlake.functions.columns import aliased_columns, quoted
from matchlake.scratch import materialize

# Terms in at most a tenth and at least a ten-thousandth of the distinct texts.
IDF_BAND = (math.log(10), math.log(10_000))
# The share of the lexicon that is in each subset.
SUBSET_SHARES = (1, 2 / 3, *(2.0**-power for power in range(1, 11) for _ in range(3)))

_TERMS_EXPR = r"array_distinct(array_remove(split(lower(coalesce(text, '')), r'[^\pL\pM\pN]+'), ''))"
_CONTENT_HASH = "xxhash64(coalesce(text, ''))"
# The band stands for a text if it holds one in so many of the terms that are not noise.
_TERM_SAMPLING_MODULUS = 4
_BROADCAST_TERMS = 2_000_000
_HEX_DIGITS = 16
_NO_SIGNATURE = "'" + "-" * _HEX_DIGITS + "'"


class Lexicon:
    """The terms of a corpus within a band of ln(texts / texts with the term).

    Terms are runs of letters and digits in lower case. Equal texts count once, and a null text is
    an empty one. An empty table gives an empty lexicon.
    """

    def __init__(
        self,
        corpus: DataFrame,
        idf_band: tuple[float, float] = IDF_BAND,
        subset_shares: Sequence[float] = SUBSET_SHARES,
        seed: int = 0,
    ):
        if not subset_shares or not all(0 < share <= 1 for share in subset_shares):
            raise ValueError(
                "A fingerprint needs subsets, each with a share above 0 and up to 1"
            )
        # The seeded hash puts the terms into a random order, so any range of it is a random subset.
        self._term = f"xxhash64({seed}, word)"
        dice = random.Random(seed)
        widths = [int(share * 2**64) for share in subset_shares]
        lows = [dice.randint(-(2**63), 2**63 - width) for width in widths]
        self._subsets = [(low, low + width - 1) for low, width in zip(lows, widths)]

        texts = materialize(
            corpus.groupBy(*aliased_columns(content=_CONTENT_HASH)).agg(
                *aliased_columns(copies="count(*)")
            )
        )
        documents = texts.count()
        most, fewest = (round(documents / math.exp(idf), 6) for idf in idf_band)
        # The copies of a text share one vote, which spares shuffling the texts to drop them.
        terms = materialize(
            corpus.select("text", *aliased_columns(content=_CONTENT_HASH))
            .join(_broadcast_if_small(texts.filter("copies > 1")), "content", "left")
            .select(*aliased_columns(vote="1 / coalesce(copies, 1)"), "text")
            .select("vote", *aliased_columns(word=f"explode({_TERMS_EXPR})"))
            .groupBy(*aliased_columns(term=self._term))
            .agg(*aliased_columns(texts="round(sum(vote))"))
            .filter(col("texts") >= fewest)
            .select("term", (col("texts") > most).alias("is_common"))
        )
        self._terms = _broadcast_if_small(terms)

    def fingerprints(
        self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """The rows of ``docs`` with a ``fingerprint`` in place of their ``text``.

        A text is signed by all its terms if the band holds none of them, or less than a quarter
        (rounded down) of those that are not noise. A subset that has none of a text's terms gives
        no signature. A text without any signature, such as one without words, is signed by its
        exact content instead, a null one as if it were empty. Rows with equal keys and equal texts
        give one row, and an empty table gives none.

        Only hashes of terms are shuffled, and nothing if ``docs`` is partitioned by its ``keys``.
        """
        key_names = {f"key_{place}": key for place, key in enumerate(keys)}
        replaced = {name.lower() for name in ("text", "fingerprint", *keys)}
        others = [name for name in docs.columns if name.lower() not in replaced]
        carried = struct(lit(0), *map(quoted, others))
        # Each text also gets one row without a term, which alone carries its other columns.
        words = docs.select(
            *aliased_columns(content=_CONTENT_HASH, **key_names),
            carried.alias("carried"),
            "text",
        ).select(
            "*", *aliased_columns(word=f"explode(array_append({_TERMS_EXPR}, NULL))")
        )
        carried_once = aliased_columns(carried="if(word IS NULL, carried, NULL)")
        too_few = f"size(in_band) < greatest((size(in_band) + size(common)) div {_TERM_SAMPLING_MODULUS}, 1)"
        signing = f"sort_array(if({too_few}, concat(in_band, common, noise), in_band))"
        kept = (
            words.join(self._terms, expr(f"term = {self._term}"), "left")
            .withColumn("term", expr(f"if(word IS NULL, NULL, {self._term})"))
            .select("content", *key_names, "term", "is_common", *carried_once)
            .groupBy("content", *key_names)
            .agg(
                *aliased_columns(
                    in_band="collect_set(if(NOT is_common, term, NULL))",
                    common="collect_set(if(is_common, term, NULL))",
                    noise="collect_set(if(is_common IS NULL, term, NULL))",
                    carried="first(carried, true)",
                )
            )
            .select("*", *aliased_columns(terms=signing))
        )
        return kept.select(
            *(col(alias).alias(key) for alias, key in key_names.items()),
            *(col("carried")[name].alias(name) for name in others),
            *aliased_columns(fingerprint=self._signatures()),
        )

    def likeness(self, a: str, b: str) -> str:
        """The share of equal signatures in two fingerprints, among those that either one has."""
        sides = ", ".join(
            f"regexp_extract_all({side}, '.{{{_HEX_DIGITS}}}', 0)" for side in (a, b)
        )
        agree = f"if(x = {_NO_SIGNATURE} AND x = y, NULL, x = y)"
        compared = f"array_compact(zip_with({sides}, (x, y) -> {agree}))"
        return f"size(array_remove({compared}, false)) / size({compared})"

    def _signatures(self) -> str:
        subsets = ", ".join(
            f"filter(terms, term -> term >= {low}L AND term <= {high}L)"
            for low, high in self._subsets
        )
        signature = (
            f"if(size(subset) = 0, {_NO_SIGNATURE}, {_to_hex('xxhash64(subset)')})"
        )
        signed = f"array_join(transform(array({subsets}), subset -> {signature}), '')"
        length = _HEX_DIGITS * len(self._subsets)
        return f"replace({signed}, repeat('-', {length}), rpad({_to_hex('content')}, {length}, '-'))"


def _broadcast_if_small(hashes: DataFrame) -> DataFrame:
    return broadcast(hashes) if hashes.count() <= _BROADCAST_TERMS else hashes


def _to_hex(value: str) -> str:
    return f"lpad(lower(hex({value})), {_HEX_DIGITS}, '0')"
