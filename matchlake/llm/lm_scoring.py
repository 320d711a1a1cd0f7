"""Train a causal self-attention language model on a full corpus and score texts with it.

Training uses local SGD with parameter averaging (McDonald, Hall and Mann, 2010). The training texts
are hash-partitioned into shards of roughly equal size (the ``portion`` column). Each round trains
one model replica per shard on a subset of the shards, and Spark averages the replicas. The first
round uses a single shard, so that later replicas share a warm start and their weights stay aligned.
Each later round uses eight times as many shards, so a few rounds cover every text in a corpus of
any size.

Tasks are stateless and the driver holds the parameters between rounds, so losing an executor only
costs its running tasks.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from matchlake.functions.columns import aliased_columns
from matchlake.llm.attention import Network, NetworkConfig, Vocabulary
from matchlake.llm.batches import row_blocks
from matchlake.llm.subwords import BOUNDARY, ID_COUNT, ID_TYPE, subword_reader
from matchlake.llm.words import read_words

_SUBWORD_COUNT_EXPR = f"(octet_length(subwords) div {ID_TYPE.itemsize} + 1)"
# For vocabulary clustering, each preceding token id is hashed into one of this many classes.
_NUM_TOKEN_CLASSES = 128
_ROUND_GROWTH_FACTOR = 8
_BLOCK_BYTES = 1 << 23


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters.

    Attributes:
        portion_subwords: Approximate number of subwords per training shard.
        first_passes: Number of epochs on the first shard. All other shards get one epoch.
        first_rate: Initial learning rate for the first round.
        rate: Initial learning rate for later rounds.
    """

    portion_subwords: int = 3_000_000
    first_passes: int = 3
    first_rate: float = 0.03
    rate: float = 0.01


def with_subwords(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``subwords``, the packed token ids of ``text``. Null and empty texts produce no ids."""
    return read_words(docs, subwords=subword_reader(ranks))


def train_network(
    encoded_df: DataFrame,
    ranks: dict[bytes, int],
    config: NetworkConfig = NetworkConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> Network:
    """Train a network on ``subwords``. Materialize the input first, since every round scans it.

    An empty text contributes only its end-of-text token, and duplicate rows are each counted. Empty
    input returns an untrained network with a uniform distribution over the token ids. The result
    is independent of the input partitioning.
    """
    texts_df = encoded_df.select(
        "subwords", *aliased_columns(draw="xxhash64(doc_id, subwords)")
    )
    bigram_counts = _count_bigrams(texts_df)
    valid_id_mask = np.zeros(ID_COUNT, bool)
    valid_id_mask[[*ranks.values(), BOUNDARY]] = True
    network = Network(
        config, Vocabulary.from_counts(bigram_counts, valid_id_mask, config)
    )

    num_shards = -(-int(bigram_counts.sum()) // schedule.portion_subwords)
    sharded_df = texts_df.select(
        "*", *aliased_columns(portion=f"pmod(draw, {num_shards}L)")
    )
    start_shard = 0
    epochs = schedule.first_passes
    learning_rate = schedule.first_rate
    while start_shard < num_shards:
        end_shard = start_shard * _ROUND_GROWTH_FACTOR + 1
        round_df = sharded_df.filter(
            f"portion >= {start_shard} AND portion < {end_shard}"
        )
        network = _train_and_average_replicas(network, round_df, epochs, learning_rate)
        start_shard = end_shard
        epochs = 1
        learning_rate = schedule.rate
    return network


def score_texts(encoded_df: DataFrame, network: Network) -> DataFrame:
    """Add ``n_subwords`` and ``score``, the log10 probability of the ``subwords`` sequence.

    Both include the end-of-text token, which is the only token scored for null and empty texts.
    Rows are scored independently and without truncation, so duplicate rows and empty input need no
    special handling.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = (
            texts[row_slice].to_pylist()
            for row_slice in row_blocks(texts, _BLOCK_BYTES)
        )
        return pa.array(np.concatenate(list(map(network.log10_probabilities, blocks))))

    return encoded_df.withColumns(
        {"n_subwords": expr(_SUBWORD_COUNT_EXPR), "score": score("subwords")}
    )


def _count_bigrams(texts_df: DataFrame) -> np.ndarray:
    """Count (token id, previous token class) pairs. Vocabulary size bounds the collected result."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundary = np.array(BOUNDARY, ID_TYPE).tobytes()
        for batch in batches:
            for row_slice in row_blocks(batch[0], _BLOCK_BYTES):
                joined = boundary.join(
                    itertools.chain([b""], batch[0][row_slice].to_pylist(), [b""])
                )
                ids = np.frombuffer(joined, ID_TYPE).astype(np.int32)
                pairs, n = np.unique(
                    ids[1:] * _NUM_TOKEN_CLASSES + (ids[:-1] & _NUM_TOKEN_CLASSES - 1),
                    return_counts=True,
                )
                yield pa.record_batch({"pair": pairs, "n": n})

    partial_counts_df = texts_df.select("subwords").mapInArrow(
        count_partition, "pair INT, n BIGINT"
    )
    pair_totals = (
        partial_counts_df.groupBy("pair").agg(*aliased_columns(n="sum(n)")).toArrow()
    )
    counts = np.zeros(ID_COUNT * _NUM_TOKEN_CLASSES, np.int64)
    counts[pair_totals["pair"].to_numpy()] = pair_totals["n"].to_numpy()
    return counts.reshape(ID_COUNT, _NUM_TOKEN_CLASSES)


def _train_and_average_replicas(
    network: Network, round_df: DataFrame, epochs: int, learning_rate: float
) -> Network:
    """Train one replica per shard and average their parameters, weighted by shard size."""

    def train_replica(shard: pa.Table) -> pa.Table:
        texts = shard.sort_by("draw")["subwords"].to_pylist()
        params = network.trained(texts, epochs, learning_rate).parameters
        weight = np.full(len(params), len(texts) + sum(map(len, texts)), np.float64)
        return pa.table(
            {"place": np.arange(len(params)), "value": params, "weight": weight}
        )

    replicas_df = round_df.groupBy("portion").applyInArrow(
        train_replica, "place BIGINT, value FLOAT, weight DOUBLE"
    )
    avg_params = (
        replicas_df.groupBy("place")
        .agg(*aliased_columns(value="sum(value * weight) / sum(weight)"))
        .toArrow()
    )
    if not len(avg_params):
        return network
    return Network(
        network.shape,
        network.vocabulary,
        avg_params.sort_by("place")["value"].to_numpy(),
    )
