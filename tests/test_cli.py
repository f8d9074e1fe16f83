"""Tests for the CLI, including jobs run against fakes of the live databases."""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from flowcast import cli
from flowcast.arguments import ForecastArgs, TrainArgs
from flowcast.catalog import QUERIES
from flowcast.functions.targets import HOURLY_ENTRIES, TEN_MINUTE_ENTRIES, Target
from flowcast.sources import stores
from flowcast.sources.databases import Database, LiveSystems
from tests.support import by_hand
from tests.support.compare import index_by_station, collect_rows
from tests.support.tables import (
    make_daily_series,
    make_payload,
    model,
    make_series_readings,
    station,
    write_tables,
)

TOTALS = make_daily_series(35)
PATH_ARGS = ["--data", "nowhere", "--out", "nowhere"]


@pytest.fixture
def one_station_dir(tmp_path):
    readings = make_series_readings("0319", TOTALS)
    stored_models = [model("0319", granule="sixty")]
    return write_tables(
        tmp_path / "data",
        readings=readings,
        stations=[station("0319")],
        station_models=stored_models,
    )


def read_published_values(spark, out_dir):
    forecasts_df = stores.forecast_targets(spark, out_dir).read_target(HOURLY_ENTRIES)
    return [row["num"] for row in collect_rows(forecasts_df.orderBy("s_time"))]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("train stationIn 20180215", "expected 3 arguments"),
        ("train stationin 20180215 ten", "unknown model"),
        ("train stationIn 20180215 ten --epochs 0", "positive"),
        ("forecast stationIn 1 20501231", "expected 4 arguments"),
        ("forecast lineIn 1 20501231 ten", "unknown model"),
        ("forecast stationIn six 20501231 ten", "32-bit integer"),
        ("run weekly_profile", "keeps no tables"),
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_status_one(
    line, complaint, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*line.split(), *PATH_ARGS])
    stderr = capsys.readouterr().err
    assert exc_info.value.code == 1
    assert stderr.startswith("usage:") and complaint in stderr


def test_module_entry_point_lists_queries():
    command = [sys.executable, "-m", "flowcast", "list"]
    result = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    assert [line.split(":")[0] for line in result.stdout.splitlines()] == list(QUERIES)


def test_argument_parsing_applies_defaults_and_clamps_steps():
    assert TrainArgs.parse(["stationOut", "20180101", "sixty", "extra"]) == (
        TEN_MINUTE_ENTRIES,
        "20180215",
    )
    assert ForecastArgs.parse(["x"] * 5) == ForecastArgs(
        TEN_MINUTE_ENTRIES, 1, "20501231"
    )
    assert ForecastArgs.parse(["stationOut", "-2", "2018", "one"]) == ForecastArgs(
        Target("outNum", "one"), 1, "2018"
    )


def test_forecast_options_and_compaction(spark, one_station_dir, out_dir, capsys):
    argv = [
        "forecast",
        "stationIn",
        "2",
        "20501231",
        "sixty",
        "--data",
        one_station_dir,
        "--out",
        out_dir,
    ]
    (stored_model,), tail = (
        by_hand.table(one_station_dir, "station_models"),
        TOTALS[-31:],
    )
    cli.main(argv)
    assert capsys.readouterr().out == "2 rows written to predict_station_in_sixty\n"
    assert read_published_values(spark, out_dir) == pytest.approx(
        by_hand.roll_out(stored_model, tail, 2)
    )
    cli.main([*argv, "--feed-latest"])
    capsys.readouterr()
    cli.main(["compact", "--out", out_dir])
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert read_published_values(spark, out_dir) == pytest.approx(
        by_hand.roll_out(stored_model, tail, 2, fed=tail[1:])
    )


def test_training_one_station_does_not_affect_other_forecasts(
    spark, tmp_path, one_station_dir, out_dir
):
    def run_forecast():
        cli.main(
            [
                "forecast",
                "stationIn",
                "1",
                "20501231",
                "sixty",
                "--data",
                two_station_dir,
                "--out",
                out_dir,
            ]
        )
        return {
            row.station_code: row.num
            for row in stores.forecast_targets(spark, out_dir).read().collect()
        }

    codes = ["0319", "0320"]
    two_station_dir = write_tables(
        tmp_path / "both",
        readings=[row for code in codes for row in make_series_readings(code, TOTALS)],
        stations=map(station, codes),
        station_models=[model(code, granule="sixty") for code in codes],
    )
    cli.main(
        f"train stationIn 20180215 sixty --units 2 2 --data {one_station_dir} --out {out_dir}".split()
    )
    models = {"0320": model("0320")} | index_by_station(
        stores.model_store(spark, out_dir).read()
    )
    assert run_forecast() == pytest.approx(
        {code: by_hand.roll_out(models[code], TOTALS[-31:], 1)[0] for code in codes}
    )


@pytest.mark.parametrize(
    ("job", "source"),
    [("archive_readings_by_day", "archive"), ("merge_feed_into_readings", "merged")],
)
def test_forecast_can_read_ingestion_output(
    spark, tmp_path, one_station_dir, out_dir, job, source
):
    stored_model = model("0319", granule="sixty")
    no_readings_dir = write_tables(
        tmp_path / "rest", stations=[station("0319")], station_models=[stored_model]
    )
    argv = f"forecast stationIn 1 20501231 sixty --data {no_readings_dir} --readings {source} --out {out_dir}".split()
    with pytest.raises(FileNotFoundError, match=source):
        cli.main(argv)
    cli.main(["run", job, "--data", one_station_dir, "--out", out_dir])
    cli.main(argv)
    assert read_published_values(spark, out_dir) == pytest.approx(
        by_hand.roll_out(stored_model, TOTALS[-31:], 1)
    )


def test_named_training_run_is_idempotent(spark, one_station_dir, out_dir, caplog):
    command = f"train stationIn 20180215 sixty --units 2 2 --data {one_station_dir} --out {out_dir} --run-name"
    for run_name in ("monday", "monday", "tuesday"):
        cli.main([*command.split(), run_name])
    history = stores.model_store(spark, out_dir).history().collect()
    assert sorted(row.run_name for row in history) == ["monday", "tuesday"]
    assert caplog.text.count("readings left out") == 3


def test_result_option_writes_report_to_parquet(spark, one_station_dir, out_dir):
    cli.main(["run", "station_series", "--data", one_station_dir, "--result", out_dir])
    assert (
        spark.read.parquet(out_dir).filter("model_type = 'inNum'").first().series
        == TOTALS
    )


def document_store():
    """Return a fake connector with MongoDB's format name and options that stores each document in a file named by ``_id``."""

    class FakeCollection(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema):
            self.folder = Path(
                options["connection.uri"], options["database"], options["collection"]
            )
            self.key = options["idFieldList"]
            self.fields = schema.names

        def read(self, partition):
            for path in self.folder.iterdir():
                yield tuple(map(json.loads(path.read_text()).get, self.fields))

        def write(self, rows):
            self.folder.mkdir(exist_ok=True)
            for row in rows:
                (self.folder / row[self.key]).write_text(json.dumps(row.asDict()))
            return WriterCommitMessage()

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            return FakeCollection(self.options, schema)

        def writer(self, schema, overwrite):
            assert not overwrite
            return FakeCollection(self.options, schema)

    return FakeMongoDataSource


def test_train_and_forecast_with_database_sources_and_sink(
    spark, tmp_path, out_dir, monkeypatch
):
    spark.dataSource.register(document_store())
    monkeypatch.setattr(Database, "jdbc", lambda url: Database("json", "path"))
    readings_dir = tmp_path / "metro" / "counts"
    stations_path = tmp_path / "stations.json"
    settings_path = tmp_path / "settings.json"
    readings_dir.mkdir(parents=True)
    for row in make_series_readings("0319", TOTALS):
        (readings_dir / row["s_time"]).write_text(
            make_payload("0319", row["s_time"], row["self_in"])
        )
    stations_path.write_text(
        json.dumps({"stationCode": "0319", "stationName": "Halt", "isOpen": 1})
    )
    connections = {
        "documents": {"uri": str(tmp_path), "database": "metro"},
        "directory": {"url": "unused"},
    }
    settings_path.write_text(
        json.dumps(
            connections
            | {"readings_collection": "counts", "stations_table": str(stations_path)}
        )
    )

    io_args = ["--databases", str(settings_path), "--out", out_dir]
    cli.main(
        [
            "train",
            "stationIn",
            "20180215",
            "sixty",
            *io_args,
            "--units",
            "3",
            "2",
            "--epochs",
            "4",
        ]
    )
    cli.main(["forecast", "stationIn", "1", "20501231", "sixty", *io_args])

    trained_model = index_by_station(stores.model_store(spark, out_dir).read())["0319"]
    assert (
        trained_model["units1"],
        trained_model["units2"],
        trained_model["updates"],
    ) == (3, 2, 8)
    (expected_num,) = by_hand.roll_out(trained_model, TOTALS[-31:], 1)
    (document_path,) = (tmp_path / "metro" / "predict_station_in_sixty").iterdir()
    assert json.loads(document_path.read_text()) == {
        "_id": "031920180216 1100",
        "station": "0319",
        "sTime": "20180216 1100",
        "num": pytest.approx(expected_num),
        "stationName": "Halt",
    }


def test_credentials_are_passed_to_connector_but_omitted_from_repr():
    # The URLs and password are dummy values for this test.
    jdbc_options = {"url": "jdbc:mysql://db.example/metro", "password": "made-up"}
    systems = LiveSystems.from_settings(
        {"uri": "mongodb://u:made-up@db.example", "database": "metro"}, jdbc_options
    )
    assert systems.directory.options_for("stations") == jdbc_options | {
        "dbtable": "stations"
    }
    assert "made-up" not in repr(systems)
