"""Tests for the command-line interface."""

import pytest

from sheetwarden import HelpLink, Options
from sheetwarden.cli import main
from sheetwarden.streaming.monitors import get_ledger_table
from sheetwarden.streaming.progress import read_batch_log
from tests.comparing import (
    QUERIES,
    assert_same_rows,
    compute_expected_rows,
    collect_rows,
)


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and "None" not in descriptions.values()


def test_query_writes_result_to_parquet(odd, output):
    main(["query", "link_extract", "--data", odd.root, "--output", output])
    output_df = odd.spark.read.parquet(output)
    assert_same_rows(
        collect_rows(output_df), compute_expected_rows("link_extract", odd.root)
    )


def test_job_reads_options_from_file(odd, tmp_path, output):
    options_path = tmp_path / "options.toml"
    options_path.write_text("max_retries = 4\n")
    main(
        [
            "run",
            "dead-letters",
            "--data",
            odd.root,
            "--output",
            output,
            f"--options={options_path}",
        ]
    )
    dead_letters_df = odd.spark.read.parquet(f"{output}/dead_letters").where(
        "error_type = 'RuntimeError'"
    )
    assert collect_rows(dead_letters_df.select("error_message")) == [
        ("Exceeded 4 retries",)
    ]


def test_ledger_stream_consumes_intake_queue(odd, output):
    path_args = ["--data", odd.root, "--output", output]
    main(["run", "intake", *path_args])
    main(["stream", "ledger", *path_args, "--queue", f"{output}/queue"])
    queued_ids = [row[:1] for row in compute_expected_rows("submission_sink", odd.root)]
    ledger_df = get_ledger_table(odd.spark, output).current()
    assert_same_rows(collect_rows(ledger_df.select("message_id")), queued_ids)
    assert (
        not read_batch_log(odd.spark, output)
        .where(f"input_rows = {len(queued_ids)}")
        .isEmpty()
    )


def test_retry_job_requires_validator_and_loads_it_by_name(odd, output, capsys):
    command = ["run", "retry", "--data", odd.root, "--output", output]
    with pytest.raises(SystemExit):
        main(command)
    assert "--validator" in capsys.readouterr().err
    main([*command, "--validator", "sheetwarden.operators.validators:enough_rows"])
    assert not odd.spark.read.parquet(f"{output}/responses").isEmpty()


def test_options_from_mapping():
    settings = {
        "allowed_hosts": ["a.example"],
        "help_links": [{"title": "T", "url": "u"}],
    }
    expected = Options(allowed_hosts=("a.example",), help_links=(HelpLink("T", "u"),))
    assert Options.from_mapping(settings) == expected


@pytest.mark.parametrize(
    "line", ["max_retrys = 1", "allowed_hosts = 'a.example'", "max_detail_rows = -1"]
)
def test_rejects_invalid_options(tmp_path, capsys, line):
    (tmp_path / "options.toml").write_text(line)
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "worker",
                "--data=d",
                "--output=o",
                f"--options={tmp_path}/options.toml",
            ]
        )
    assert line.split()[0] in capsys.readouterr().err
