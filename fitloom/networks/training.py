"""Data-parallel training with local SGD and an outer update (Stich 2019; Chen and Huo 2016).

Rows are partitioned by id into blocks of about `sync_steps` batches, which are stored as packed
matrices in shared storage. Each round is one Spark job: each of `shards` tasks trains on one block
from the same weights and optimizer state, a tree aggregation averages both, and the outer update
compensates for the steps being split across shards. The number of rounds per epoch scales with the
row count, so the algorithm is the same at any data size. The same jobs evaluate the previous epoch
and are shared by all jointly trained networks. Blocks and random draws depend only on the data,
the configuration and the shard count, so task retries and job restarts produce the same model.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column
from fitloom.networks import shard
from fitloom.networks.embeddings import VectorTable
from fitloom.networks.model import AnySnapshot, FittedNetwork, Snapshot
from fitloom.networks.rounds import Order, run_epoch, store_rounds
from fitloom.networks.spec import Network
from fitloom.operators.splits import SPLIT, TRAIN
from fitloom.sources.outputs import OutputFolder

SHARDS_CONFIG_KEY = "spark.fitloom.shards"
# Layer weights are sent to every task in every round. Embeddings are not, so they are excluded.
MAX_PARAMETERS = 20_000_000


def get_shard_count(spark: SparkSession, n_batches: int) -> int:
    """Return `spark.fitloom.shards` if set, else the default parallelism capped at `n_batches`."""
    default_shards = min(spark.sparkContext.defaultParallelism, max(n_batches, 1))
    return int(spark.conf.get(SHARDS_CONFIG_KEY, None) or default_shards)


def train_networks(
    df: DataFrame,
    id_column: ColumnOrName,
    features: ColumnOrName,
    label: str,
    networks: Mapping[str, Network],
    checkpoint_dir: OutputFolder | None = None,
    pause_after_epoch: int | None = None,
    shards: int | None = None,
    after_epoch: Callable[[str, FittedNetwork], None] | None = None,
) -> dict[str, FittedNetwork]:
    """Fit the networks on rows whose `split` is 'train', validating on the rest each epoch.

    If `checkpoint_dir` is given, every epoch is saved there under the network's name, and later
    calls resume from the latest checkpoint. The call returns once `pause_after_epoch` completes.
    `shards` is the number of parallel training tasks and defaults to `get_shard_count`.
    """
    spark = df.sparkSession
    n_ids, *other_id_counts = {len(network.embeddings) for network in networks.values()}
    if other_id_counts:
        raise ValueError("networks that share passes must embed the same ids")
    examples_df = _split_features(df, id_column, features, label, n_ids)
    is_train = ~F.col("is_valid")
    n_train, n_valid, mean_label, n_numeric = examples_df.agg(
        F.count_if(is_train),
        F.count_if("is_valid"),
        F.coalesce(F.avg(F.when(is_train, F.col("y"))), F.lit(0.0)),
        F.coalesce(F.max(F.size("x")), F.lit(0)),
    ).first()
    input_dims = {
        name: network.input_width(n_numeric) for name, network in networks.items()
    }
    if (
        sum(shard.size(networks[name], input_dims[name]) for name in networks)
        > MAX_PARAMETERS
    ):
        raise ValueError(f"the networks have over {MAX_PARAMETERS:,} parameters")

    def load_or_initialize(name: str, network: Network) -> FittedNetwork:
        if checkpoint_dir is None or checkpoint_dir.latest(name) is None:
            weights = shard.initial_weights(network, input_dims[name], mean_label)
            embeddings = VectorTable.empty(spark) if n_ids else None
            snapshot = Snapshot(
                shard.fresh_state(weights), np.zeros_like(weights), embeddings
            )
            return FittedNetwork(
                network, n_numeric, n_train, n_valid, snapshot, snapshot
            )
        model = FittedNetwork.load(checkpoint_dir, name, network)
        if (model.n_numbers, model.n_train, model.n_valid) != (
            n_numeric,
            n_train,
            n_valid,
        ):
            raise ValueError(
                f"the state saved as {name!r} was trained on different rows"
            )
        return model

    def on_epoch_end(name: str, model: FittedNetwork) -> None:
        if checkpoint_dir is not None:
            model.save(checkpoint_dir, name)
        if after_epoch is not None:
            after_epoch(name, model)

    models = {
        name: load_or_initialize(name, network) for name, network in networks.items()
    }
    if n_train:
        configs = [network.training for network in networks.values()]
        shards = shards or get_shard_count(
            spark, min(n_train // config.batch_size for config in configs)
        )
        block_size = min(config.sync_steps * config.batch_size for config in configs)
        n_blocks = [
            shards * math.ceil(n / (shards * block_size))
            for n in (n_train, max(n_valid, 1))
        ]
        rounds = store_rounds(examples_df, *n_blocks, shards)
        _run_epochs(
            rounds,
            shards,
            n_numeric,
            models,
            on_epoch_end,
            pause_after_epoch or math.inf,
        )
    for model in models.values():
        model.latest, model.best = model.latest.fetched(), model.best.fetched()
    return models


def _split_features(
    df: DataFrame,
    id_column: ColumnOrName,
    features: ColumnOrName,
    label: str,
    n_ids: int,
) -> DataFrame:
    """Split the features into embedding `ids` (the last `n_ids`) and numeric `x` (the rest).

    The output columns are `id`, `is_valid`, `x`, `y` and `ids`.
    """
    examples_df = df.select(
        column(id_column).alias("id"),
        (F.col(SPLIT) != TRAIN).alias("is_valid"),
        column(features).alias("x"),
        column(label).cast("float").alias("y"),
    )
    numeric, ids = F.col("x"), F.array()
    if n_ids:
        numeric = F.slice("x", 1, F.size("x") - n_ids)
        ids = F.slice("x", -n_ids, n_ids)
    return examples_df.withColumns(
        {"x": numeric.cast("array<float>"), "ids": ids.cast("array<bigint>")}
    )


def _run_epochs(
    rounds: list[DataFrame],
    shards: int,
    n_numeric: int,
    models: Mapping[str, FittedNetwork],
    on_epoch_end: Callable[[str, FittedNetwork], None],
    pause_after_epoch: float,
) -> None:
    def plan_next_epoch(
        model: FittedNetwork, unscored: AnySnapshot | None
    ) -> Order | None:
        epoch = model.epoch + (unscored is not None) + 1
        should_train = epoch <= min(model.network.training.epochs, pause_after_epoch)
        if model.progress.stopped or not (unscored or should_train):
            return None
        return Order(
            model.network,
            unscored or model.latest,
            unscored,
            epoch if should_train else None,
        )

    plans = {name: plan_next_epoch(model, None) for name, model in models.items()}
    while plans := {name: plan for name, plan in plans.items() if plan}:
        states, metric_totals = run_epoch(
            rounds, shards, n_numeric, list(plans.values())
        )
        for (name, plan), state, metric_sums in zip(
            plans.items(), states, metric_totals, strict=True
        ):
            model = models[name]
            if plan.scored is not None:
                metrics = metric_sums / np.array(
                    [[model.n_train], [model.n_valid or math.nan]]
                )
                metrics[:, 1] *= 1.0 if model.network.is_classifier else math.nan
                model.record(plan.scored, metrics.ravel().tolist())
                on_epoch_end(name, model)
            plans[name] = plan_next_epoch(model, state.current if plan.epoch else None)
