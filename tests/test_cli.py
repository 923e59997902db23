"""The command line lists every job with a one-line summary."""

from __future__ import annotations

import inspect

from clinic_analytics import jobs
from clinic_analytics.__main__ import job_names, main


def test_list_shows_every_job_with_a_summary(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    public = {n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")}
    assert [line.split()[0] for line in lines] == sorted(public) == job_names()
    assert all(len(line.split(maxsplit=1)) == 2 for line in lines)
