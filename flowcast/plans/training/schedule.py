"""Estimate the workload of scheduled training calls before they run on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from flowcast.functions import numeric
from flowcast.operators.calls import totals_for_calls, parse_train_calls
from flowcast.operators.readings import since
from flowcast.operators.series import MIN_TRAINING_LENGTH, updates_per_epoch
from flowcast.operators.training import STANDARD_CONFIG
from flowcast.sources.tables import read_job_calls, read_readings


def training_call_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scheduled training call and count the models and weight updates it would produce.

    Training time grows with the number of updates, so this dry run exposes malformed or oversized calls before they
    use cluster resources.
    """
    calls = parse_train_calls(read_job_calls(spark, data_dir))
    is_valid = col("refusal").isNull()
    totals = totals_for_calls(
        read_readings(spark, data_dir), calls.filter(is_valid), "start_date", since
    )

    config_keys = ["model_type", "bucketing", "start_date"]
    can_train = (col("n_obs") >= MIN_TRAINING_LENGTH) & col("varies")
    workload_metrics = {
        "n_models": count("*"),
        "n_trainable": count_if(can_train),
        "updates": F.sum(
            when(can_train, STANDARD_CONFIG.epochs * updates_per_epoch(col("n_obs")))
        ),
        "longest_series": F.max("n_obs"),
    }
    workload = (
        totals.groupBy(*config_keys, "station_code")
        .agg(count("*").alias("n_obs"), numeric.has_variance("total").alias("varies"))
        .groupBy(config_keys)
        .agg(*(metric.alias(name) for name, metric in workload_metrics.items()))
    )
    return calls.join(workload, config_keys, "left").select(
        "call_id",
        coalesce("refusal", lit("ok")).alias("outcome"),
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("model_type", "start_date", "granule")
        ),
        *(when(is_valid, zeroifnull(name)).alias(name) for name in workload_metrics),
    )
