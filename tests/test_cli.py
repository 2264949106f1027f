"""The CLI exposes every job and its options."""

import pytest

from cardsignal import cli


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_help_prints_job_description(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert cli.discover_jobs()[name].__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(spark, tiny_data, tmp_path, workspace):
    output_dir = str(tmp_path / "result")
    options = ["--shifts", "-1", "-3", "--lookback", "none", "--workspace", workspace]
    cli.main(
        ["replay_shifted_new_purchases", tiny_data, *options, "--output", output_dir]
    )
    assert {row.shift for row in spark.read.parquet(output_dir).collect()} == {-1, -3}
    assert (tmp_path / "workspace" / "shifted_new_purchases" / "lookback=None").is_dir()


def test_prints_result_without_output_directory(spark, tiny_data, capsys):
    cli.main(["global_anchors", tiny_data])
    assert "earliest_activation" in capsys.readouterr().out
