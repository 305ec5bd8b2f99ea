"""Tests for the command-line interface."""

import pytest

from tallyhouse.catalog import discover_entry_points, discover_stream_jobs
from tallyhouse.cli import main


def test_list_describes_every_job(capsys):
    main(["list"])
    described_jobs = {
        line.split()[0] for line in capsys.readouterr().out.splitlines() if "." in line
    }
    assert (
        described_jobs == discover_entry_points().keys() | discover_stream_jobs().keys()
    )


@pytest.mark.parametrize(
    "command",
    [
        "run net_inflow --input in --output out",
        "stream assets --input in --output out --logs-from kafka",
    ],
)
def test_rejects_conflicting_options(command):
    with pytest.raises(SystemExit):
        main(command.split())
