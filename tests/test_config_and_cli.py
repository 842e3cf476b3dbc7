"""Tests for config loading and validation, and for running jobs from the CLI."""

import inspect

import pytest

from riskweave import cli
from riskweave.config import SCREENING, load_config
from riskweave.errors import ConfigError
from riskweave.sources.tables import Table


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("a.toml", "[fit]\nc = 2"),
        ("a.json", '{"fit": {"c": 2}}'),
        ("a.yml", "fit:\n  c: 2"),
    ],
)
def test_config_file_overrides_only_specified_keys(tmp_path, name, text):
    if name.endswith("yml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(text)
    config = load_config(tmp_path / name, split={"seed": 1})
    assert (config.fit.c, config.fit.max_iter, config.split.seed, config.roles) == (
        2.0,
        10_000,
        1,
        SCREENING.roles,
    )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"fit": {"penalty": "l1"}}, "unknown settings in config.fit"),
        ({"fit": {"max_iter": "many"}}, "config.fit.max_iter must be of type int"),
        ({"fit": {"c": 0}}, "must be positive"),
        ({"fit": {"class_weights": "even"}}, "'balanced' or two positive numbers"),
        ({"tuning": {"class_weights": [1, 0]}}, "'balanced' or two positive numbers"),
        ({"split": {"test_share": 1}}, "between 0 and 1"),
        ({"roles": {"numerics": "age"}}, "must be a list"),
        ({"roles": {"numerics": ["age", "Country"]}}, "more than one role"),
        ({"roles": {"target": "id"}}, "reserved"),
        ({"roles": {"target": "is ill?"}}, "only ASCII letters"),
        ({"features": {"stored": ["age"]}}, "among roles.categoricals"),
        ({"tables": {"test": "train_set"}}, "must differ"),
    ],
)
def test_rejects_invalid_settings(settings, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load_config(**settings)


def test_rejects_missing_or_malformed_config_file(tmp_path):
    (tmp_path / "malformed.toml").write_text("[fit")
    for name in ("malformed.toml", "missing.toml"):
        with pytest.raises(ConfigError, match=f"cannot read .*{name}"):
            load_config(tmp_path / name)


def test_all_jobs_share_signature_and_appear_in_help(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in cli.JOBS.items():
        assert list(inspect.signature(job).parameters) == ["spark", "source", "config"]
        assert f"  {name} " in help_text


def test_runs_job_from_cli(spark, awkward_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "table_shapes",
            "--source",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--save-as",
            "shapes",
        ]
    )
    assert "column_count" in capsys.readouterr().out
    assert Table(spark, str(tmp_path / "shapes")).read().count() == 2

    with pytest.raises(SystemExit, match="1"):
        cli.main(["table_shapes", "--source", str(tmp_path)])
    assert "there is no table train_set" in capsys.readouterr().err
