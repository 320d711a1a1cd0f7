"""Queries that run each operator on a full corpus with production settings."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.columns import aliased_columns
from matchlake.llm import recipe
from matchlake.llm.corpus import Corpus
from matchlake.llm.decontamination import find_leaks
from matchlake.llm.language import identify_language
from matchlake.llm.licenses import scan_licenses
from matchlake.llm.lm_scoring import score_texts, train_network
from matchlake.llm.mixing import plan_mix
from matchlake.llm.sharding import shard_documents
from matchlake.llm.simhash import find_near_duplicates
from matchlake.llm.subwords import read_ranks, subword_reader
from matchlake.llm.tokens import BytePairs, count_tokens, tokenizer_file
from matchlake.llm.warc import WarcArchive
from matchlake.llm.word_baseline import frequent_word_reader, score_words, count_words
from matchlake.llm.words import read_words
from matchlake.scratch import materialize, allocate_location

TOKENIZER = "byte_bpe_50k"
TOKEN_LIMIT = 512
SCORING_FOLDS = 7


def minimax_shards(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size."""
    docs = Corpus(spark, corpus_path).documents
    checksummed_df = docs.select(
        "doc_id", "text", *aliased_columns(text_crc32="crc32(coalesce(text, ''))")
    )
    shard_cols = aliased_columns(
        law="'bytes'", shard="shard", slot="slot", grown_shard="int(NULL)"
    )
    return shard_documents(checksummed_df, recipe.NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", *shard_cols
    )


def benchmark_leaks(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match position."""
    corpus = Corpus(spark, corpus_path)
    return find_leaks(corpus.documents, corpus.benchmark).drop("text_hash")


def simhash_groups(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        Corpus(spark, corpus_path).documents, **recipe.NEAR_DEDUP_OPTIONS
    )
    hex_cols = aliased_columns(fingerprint="lpad(lower(hex(fingerprint)), 16, '0')")
    return clusters_df.select("doc_id", *hex_cols, "component_id")


def document_languages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Predict each document's language. Rows marked ``held_out`` are excluded from training."""
    docs = Corpus(spark, corpus_path).documents
    held_out_cols = aliased_columns(held_out=recipe.held_out(recipe.LANGUAGE_FOLDS))
    predictions_df = identify_language(docs, recipe.fit_language_models(docs))
    return predictions_df.select(
        "doc_id", *held_out_cols, "lang_pred", "score", "bits_per_byte"
    )


def attention_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return document log10 probabilities under the attention model and the word-count baseline."""
    ranks = read_ranks(tokenizer_file(f"{TOKENIZER}.tiktoken"))
    held_out_cols = aliased_columns(held_out=recipe.held_out(SCORING_FOLDS))
    docs = Corpus(spark, corpus_path).documents.select("doc_id", "text", *held_out_cols)
    word_counts = count_words(docs.filter("NOT held_out"))
    tokenized_df = read_words(
        docs, subwords=subword_reader(ranks), found=frequent_word_reader(word_counts)
    )
    encoded_df = materialize(tokenized_df.drop("text"))
    scored_df = score_texts(
        encoded_df, train_network(encoded_df.filter("NOT held_out"), ranks)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )
    return score_words(scored_df.drop("subwords"), word_counts).select(
        "doc_id", "held_out", *metric_cols
    )


def token_counts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return each document's token count and the length of its longest prefix within the limit."""
    tokenizer = BytePairs.from_file(tokenizer_file(f"{TOKENIZER}.json"))
    counts_df = count_tokens(
        Corpus(spark, corpus_path).documents, tokenizer, TOKEN_LIMIT
    )
    size_cols = aliased_columns(n_bytes="bigint(coalesce(octet_length(text), 0))")
    return counts_df.select(
        "doc_id", *size_cols, "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def license_matches(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return the license texts matched in each document, with their positions."""
    matches_df = scan_licenses(Corpus(spark, corpus_path).documents)
    return matches_df.filter("is_best").drop("text_hash", "is_best")


def warc_round_trip(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Archive all pages to shared scratch storage, then read back and audit each WARC record."""
    archive = WarcArchive(spark, allocate_location(spark, "warc"))
    archive.write(
        Corpus(spark, corpus_path).pages, captured_at=datetime.now(timezone.utc)
    )
    return archive.audit()


def source_mix(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = Corpus(spark, corpus_path).documents
    plan_df = plan_mix(docs, recipe.assign_source_weights(docs), **recipe.MIX_OPTIONS)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
