"""The command-line runner lists and runs jobs."""

from rxtrends.__main__ import main
from rxtrends.jobs.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)
