"""Import externally trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    isnull,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from flowcast.operators.models import USABLE, verdict
from flowcast.operators.stations import get_open_stations
from flowcast.session import resolve_output_dir
from flowcast.sources.stores import (
    MODEL_KEYS,
    model_quarantine,
    model_store,
    with_training_metadata,
)
from flowcast.sources.tables import read_station_models, read_stations


def import_model_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid models into the model store, quarantine invalid ones, and return a summary of each stored row.

    ``orphan`` flags models whose station is not open. They are still imported because stations can reopen.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    store = model_store(spark, out_dir)
    quarantine = model_quarantine(spark, out_dir)
    validated_models = read_station_models(spark, data_dir).withColumn(
        "verdict", verdict()
    )
    is_usable = col("verdict") == USABLE
    imported = store.written_by(
        store.upsert(with_training_metadata(validated_models.filter(is_usable)))
    )
    quarantined = quarantine.written_by(
        quarantine.upsert(validated_models.filter(~is_usable))
    )

    sum_of_squares = aggregate(
        col("weights").cast("array<double>"), lit(0.0), lambda acc, w: acc + w * w
    )
    open_stations = get_open_stations(read_stations(spark, data_dir)).select(
        "station_code", lit(True).alias("served")
    )
    return (
        quarantined.unionByName(
            imported.withColumn("verdict", lit(USABLE)).select(quarantined.columns)
        )
        .select(
            "model_path",
            *MODEL_KEYS,
            "verdict",
            zeroifnull(array_size("weights")).alias("weight_count"),
            when(is_usable, sqrt(sum_of_squares)).alias("weight_norm"),
        )
        .join(open_stations, "station_code", "left")
        .select(
            "model_path",
            *MODEL_KEYS,
            "verdict",
            "weight_count",
            "weight_norm",
            isnull("served").alias("orphan"),
        )
    )
