"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage is checkpointed as Parquet to shared scratch storage and read back by the next, so losing
an executor only requires recomputing part of one stage. Every stage returns empty output for empty
input and preserves extra document columns; see each stage's docstring for its other rules.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm import recipe
from matchlake.llm.corpus import Corpus
from matchlake.scratch import allocate_location, scratch_scope

STAGES = [
    ("language_id", recipe.keep_known_languages),
    ("near_dedup", recipe.keep_one_of_each),
    ("decontamination", recipe.keep_uncontaminated),
    ("mixing", recipe.mix_sources),
    ("sharding", recipe.cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the documents with shard and slot."""
    docs = Corpus(spark, sf_dir).documents
    for stage_name, stage in STAGES:
        output_path = allocate_location(spark, stage_name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
