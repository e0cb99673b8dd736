"""Tests for neural network gradients, convergence, and reproducibility of distributed training."""

from dataclasses import replace

import numpy as np
import pytest
from fitloom.networks.training import SHARDS_CONFIG_KEY, get_shard_count


@pytest.fixture(scope="module")
def rows(spark):
    return make_separable_df(spark, 400)


def make_separable_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id",
        "if(id % 5 = 0, 'valid', 'train') AS split",
        "array(sin(id), cos(id * 1.7)) AS x",
        "int(sin(id) > cos(id * 1.7)) AS y",
    )


def test_shard_count_follows_session_config(spark):
    assert get_shard_count(spark, 10**9) == spark.sparkContext.defaultParallelism
    assert get_shard_count(spark, 0) == 1
    configured_session = spark.newSession()
    configured_session.conf.set(SHARDS_CONFIG_KEY, "500")
    assert get_shard_count(configured_session, 3) == 500
