"""Tests for the command-line interface."""

import pandas as pd
import pytest

from foregauge import cli
from tests.building import city, fact, write_tables


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path,
        dim_cities=[city(1, "O'Town")],
        fact_actual=[fact(30, 0, 10.0)],
        fact_forecast=[fact(30, 24, 12.5), fact(30, 3, 10.5)],
    )


@pytest.mark.parametrize(
    "arguments", [[], *[[name] for name in cli.discover_commands()]], ids=str
)
def test_every_command_has_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0
    assert "usage: foregauge" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["usable_horizon", "d", "--tolerance", "1.5"]).tolerance == 1.5
    assert parse(["stream_ingest", "d", "--files-per-batch", "2"]).files_per_batch == 2
    assert parse(["run_etl", "d", "--strict"]).strict is True
    assert parse(["drop_tables", "d", "--names", "a", "b"]).names == ["a", "b"]


def test_prints_report(spark, data_dir, capsys):
    cli.main(
        ["error_at_lead", data_dir, "--city-name", "O'Town", "--lead-time", "3"], spark
    )
    assert "|0.5  |1 " in capsys.readouterr().out


def test_saves_parameterized_query_result(spark, data_dir, tmp_path):
    sql_args = ["--sql", "SELECT city_id FROM dim_cities WHERE city_name = :name"]
    bind_args = ["--values", '{"name": "O\'Town"}']
    cli.main(
        [
            "query_tables",
            data_dir,
            *sql_args,
            *bind_args,
            "--save",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert pd.read_parquet(tmp_path / "out").city_id.tolist() == [1]
