from quern.__main__ import JOBS, main


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_cli_rejects_unknown_job():
    assert main(["no_such_job", "a", "b"]) == 2
