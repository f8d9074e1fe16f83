"""Networks with the same layer sizes are co-located in the same tasks so they can be stacked."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from flowcast.functions import lstm
from flowcast.operators.training import (
    SINGLE_EPOCH_CONFIG,
    QUICK_CONFIG,
    _map_model_batches,
    fit_models,
)


def test_each_task_fits_networks_of_same_size(spark):
    series_df = spark.range(0, 96, numPartitions=2).selectExpr(
        "id",
        "int(id % 3 + 1) AS units1",
        "2 AS units2",
        "sequence(1L, 35L) AS series",
        "35L AS n_obs",
    )
    fitted = (
        fit_models(series_df, SINGLE_EPOCH_CONFIG)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(fitted["id"]) == list(range(96)) and set(fitted["updates"]) == {2}
    assert fitted.groupby("task")["units1"].nunique().max() == 1


def test_model_batch_spans_multiple_stacks(spark):
    stack_size = lstm.networks_per_stack(
        QUICK_CONFIG.units, QUICK_CONFIG.batch_size, training=True
    )
    series_df = spark.range(
        3 * stack_size * spark.sparkContext.defaultParallelism
    ).selectExpr("sequence(1L, 35L) AS series", "35L AS n_obs")
    sizes_df = _map_model_batches(
        series_df,
        QUICK_CONFIG,
        lambda batch: {"together": len(batch.series)},
        "together int",
    )
    assert sizes_df.agg(F.min("together")).first()[0] > 2 * stack_size


def test_stacks_are_compacted_to_exclude_stopped_networks(monkeypatch):
    stack_size = lstm.networks_per_stack((8, 8), 8, training=True)
    batch = np.arange(8)[None]
    stack_sizes, networks_cls = [], lstm._Networks
    monkeypatch.setattr(
        lstm,
        "_Networks",
        lambda params, *args: stack_sizes.append(len(params[0]))
        or networks_cls(params, *args),
    )
    initial_weights = lstm.init_weights((8, 8), 1)
    weights = np.tile(initial_weights, (4 * stack_size, 1))
    series = [np.sin(np.arange(40))] * 4 * stack_size
    lstm.run_epoch(
        weights,
        np.zeros_like(weights),
        (8, 8),
        series,
        [batch, batch[:0]] * 2 * stack_size,
        0.006,
        0.001,
        30,
    )
    assert stack_sizes == [stack_size, stack_size]
    assert (
        (weights[1::2] == initial_weights).all()
        and (weights[::2] == weights[0]).all()
        and (weights[0] != initial_weights).any()
    )
