"""Scalability tests that check query plans and the handling of skewed input with a single hot key."""

import math
import random
import re
import statistics
from fractions import Fraction
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, spark_partition_id

from flowcast.catalog import QUERIES
from flowcast.functions.targets import STANDARD_TARGETS
from flowcast.operators.lookup import look_up, salted_lookup_join
from flowcast.operators.quantiles import exact_median, exact_quantiles
from flowcast.operators.running import with_running_aggregates
from flowcast.operators.totals import totals_by_target
from flowcast.operators.workload import repartition_by_workload
from tests.support.tables import write_tables

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def aggregate_per_partition(df, agg_expr):
    return [row[1] for row in df.groupBy(spark_partition_id()).agg(agg_expr).collect()]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_slow_operators_and_accepts_empty_tables(
    spark, empty_dir, name, capsys, written_plans
):
    result_df = QUERIES[name](spark, empty_dir)
    for plan in (*written_plans, get_query_plan(result_df, capsys)):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert result_df.collect() == []


def test_forecast_prunes_scans_and_minimises_shuffles(spark, tiny_dir, capsys):
    plan = get_query_plan(QUERIES["forecast_nested"](spark, tiny_dir), capsys)
    assert "LessThanOrEqual(s_date,20501231)" in plan and "EqualTo(granule,ten)" in plan
    assert (
        "struct<s_date:string,s_time:string,station_code:string,self_in:bigint,transfer_in:bigint>"
        in plan
    )
    assert "partial_sum" in plan and "WindowGroupLimit" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert plan.index("partial_sum") < plan.index("RLIKE")


@pytest.mark.parametrize(
    "name",
    [
        "backtest_forecast",
        "forecast_scheduled_calls",
        "training_call_plan",
        "repair_series",
    ],
)
def test_readings_are_scanned_once(spark, awkward_dir, name, capsys, written_plans):
    plans = "".join(
        [get_query_plan(QUERIES[name](spark, awkward_dir), capsys), *written_plans]
    )
    assert len(re.findall(r"Location: .*/readings\.parquet", plans)) == 1


def test_rollouts_run_in_multiple_tasks(spark, sample_dir, out_dir):
    QUERIES["forecast_exits"](spark, sample_dir, out_dir)
    # Each rollout task writes one part file of the run report.
    assert len(list(Path(out_dir).glob("reports/*/stations/*.parquet"))) >= 6


def test_salting_splits_hot_key_below_aqe_skew_threshold(spark, configure):
    configure(NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id % 3 > 0, 0, id % 500) AS key", "id"
    )
    joined_df = salted_lookup_join(
        df,
        spark.range(400).selectExpr("id AS key", "-id AS value"),
        ["key"],
        spread_by="id",
    )
    actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual["id"]) == [n for n in range(30_000) if n % 3 or n % 500 < 400]
    assert (actual["value"] == -actual["key"]).all()
    assert actual[actual["key"] == 0].groupby("task").size().max() < 10_000


def test_totals_partitions_are_balanced_despite_skewed_station(spark):
    readings_df = spark.range(120_000).selectExpr(
        "if(id < 24000, string(id div 60), 'hub') AS station_code",
        "format_string('20180215 09%02d', id % 60) AS s_time",
        *(
            f"1L AS {column}"
            for column in ("self_in", "transfer_in", "self_out", "transfer_out")
        ),
    )
    partition_sizes = aggregate_per_partition(
        totals_by_target(readings_df, STANDARD_TARGETS), count("*")
    )
    assert sum(partition_sizes) == 401 * 26
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * statistics.fmean(
        partition_sizes
    )


def test_lookup_triggers_aqe_skew_join_unlike_plain_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 > 0, 0, id % 500)) AS key", "id"
    )
    lookup_df = spark.range(1000).groupBy(expr("string(id % 500) AS key")).count()
    outcomes = []
    for joined_df in (df.join(lookup_df, "key"), look_up(df, lookup_df, ["key"])):
        result_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        outcomes.append(
            (
                sorted(result_df.collect()),
                "skew=true" in get_query_plan(result_df, capsys),
            )
        )
    (plain_rows, plain_uses_skew_join), (lookup_rows, lookup_uses_skew_join) = outcomes
    assert lookup_rows == plain_rows
    assert lookup_uses_skew_join and not plain_uses_skew_join


def test_running_aggregates_for_group_spanning_multiple_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    rng = random.Random(0)
    groups = {
        key: [rng.randrange(-99, 99) for _ in range(size)]
        for key, size in {"a": 7, "hub": 900, "z": 90}.items()
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, position int, value long")
    value = col("value")
    result_df = with_running_aggregates(
        df, ["key"], ["position"], {"sum": ("sum", value)}, {"max": ("max", value)}
    )
    actual = result_df.select(
        "key", "position", "sum", "max", spark_partition_id().alias("task")
    ).collect()
    for key, values in groups.items():
        group_rows = sorted(row for row in actual if row.key == key)
        assert [row["sum"] for row in group_rows] == list(
            accumulate(values[:-1], initial=0)
        )
        assert [row["max"] for row in group_rows] == [
            max(values[row.position + 1 :], default=None) for row in group_rows
        ]
    assert len({row.task for row in actual if row.key == "hub"}) > 2


def test_quantiles_are_exact_for_groups_far_larger_than_the_sketch(spark):
    df = spark.range(0, 200_007, numPartitions=8).selectExpr(
        "CASE WHEN id < 1 THEN 'one' WHEN id < 7 THEN 'few' WHEN id % 3 = 0 THEN 'ties' ELSE 'hub' END AS key",
        "double(hash(id) % if(id % 3 = 0, 4, 1000000)) AS value",
    )
    groups = {
        key: sorted(values) for key, values in df.toPandas().groupby("key")["value"]
    }
    quantiles = {"low": Fraction(1, 10), "high": Fraction(9, 10)}
    assert {
        key: tuple(stats)
        for key, *stats in exact_quantiles(df, ["key"], "value", quantiles).collect()
    } == {
        key: (
            len(values),
            *(values[math.ceil(len(values) * q) - 1] for q in quantiles.values()),
        )
        for key, values in groups.items()
    }
    medians = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(exact_median(df, ["key"], "value", "median").collect()) == medians


@pytest.mark.parametrize("partitions", [3, 200])
def test_training_tasks_are_balanced_and_scale_with_workload(spark, partitions):
    df = spark.range(0, 20_000, numPartitions=partitions).withColumn(
        "size", pmod(F.hash("id"), lit(100))
    )
    loads = aggregate_per_partition(
        repartition_by_workload(df, col("size"), work_per_task=5000), F.sum("size")
    )
    assert len(loads) >= sum(loads) / 5000
    assert max(loads) < 1.1 * min(loads)
