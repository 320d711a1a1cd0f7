"""Settings and pipeline steps for preparing a training set.

Each step takes the Spark session, the previous step's output documents, and the corpus path.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.corpus import Corpus
from matchlake.llm.decontamination import drop_leaks
from matchlake.llm.language import (
    LanguageModels,
    filter_by_language_confidence,
    train_language_models,
)
from matchlake.llm.mixing import mix_documents
from matchlake.llm.rows import long_array
from matchlake.llm.sharding import shard_documents
from matchlake.llm.simhash import drop_near_duplicates
from matchlake.operators.ordered import with_global_row_number

LANGUAGE_FOLDS = 4
NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "max_distance": 2}
SOURCE_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = {"budget_share": 1.5, "max_passes": 2}
NUM_SHARDS = 24

_HELD_OUT_FOLD = 2


def held_out(num_folds: int) -> str:
    """Return a SQL predicate for documents in the held-out fold. Null ids are never held out."""
    return f"(crc32(string(doc_id)) % {num_folds} <=> {_HELD_OUT_FOLD})"


def fit_language_models(docs: DataFrame) -> LanguageModels:
    """Train language identification models on the labelled documents that are not held out."""
    return train_language_models(docs.filter(f"NOT {held_out(LANGUAGE_FOLDS)}"))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point, nulls last."""
    sources_df = with_global_row_number(
        docs.select("source").distinct(), ["source IS NULL", "source"], "turn", 0
    )
    weight_expr = f"{long_array(SOURCE_WEIGHTS)}[turn % {len(SOURCE_WEIGHTS)}]"
    return sources_df.selectExpr("source", f"{weight_expr} AS weight")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, corpus_path: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages, including null and empty texts."""
    return filter_by_language_confidence(docs, fit_language_models(docs))


def keep_one_of_each(
    spark: SparkSession, docs: DataFrame, corpus_path: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, **NEAR_DEDUP_OPTIONS)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, corpus_path: str
) -> DataFrame:
    """Drop documents that contain a corpus benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, Corpus(spark, corpus_path).benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_path: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including null, meets its target."""
    return mix_documents(docs, assign_source_weights(docs), **MIX_OPTIONS)


def cut_into_shards(
    spark: SparkSession, docs: DataFrame, corpus_path: str
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Identical texts go to the same shard."""
    return shard_documents(docs, NUM_SHARDS)
