import csv
from pathlib import Path

import pytest

from partpulse.cli import main
from partpulse.registry import QUERIES

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("arguments", [[]])
def test_help_lists_commands(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        main([*arguments, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in arguments or QUERIES)


def test_report_is_written_with_given_settings(capsys, sample_dir, output_dir):
    settings = [
        "--run-time",
        "2026-03-17T18:30",
        "--catalog-alert-top",
        "3",
        "--format",
        "csv",
    ]
    assert (
        main(["top_brands", "--input", sample_dir, "--output", output_dir, *settings])
        == 0
    )
    first_stdout = capsys.readouterr().out
    (file,) = Path(first_stdout.strip()).glob("*.csv")
    ranks = [
        row["revenue_rank"] for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert ranks == ["1", "2", "3"]

    main(["top_brands", "--input", sample_dir, "--output", output_dir, *settings])
    assert capsys.readouterr().out == first_stdout
    assert len(list(Path(first_stdout.strip()).glob("*.csv"))) == 1


def test_job_accepts_first_and_last_run_options(sample_dir, output_dir):
    range_args = [
        "--first-run",
        "2026-03-17T01:00-04:00",
        "--last-run",
        "2026-03-17T06:00",
    ]
    main(
        [
            "contact_center_catch_up",
            "--input",
            sample_dir,
            "--output",
            output_dir,
            *range_args,
        ]
    )
    partitions = sorted(path.name for path in Path(output_dir).rglob("run_id=*"))
    assert partitions == ["run_id=20260317T050000Z", "run_id=20260317T060000Z"]
