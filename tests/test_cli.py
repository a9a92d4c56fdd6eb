"""The command-line runner."""

import os

from blotter.__main__ import JOBS, main


def test_cli_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "closure_top3 " in out and len(out.strip().splitlines()) == len(JOBS)


def test_cli_runs_a_job_into_a_new_dataset(spark, data_root, scratch):
    target = os.path.join(scratch, "age_groups")
    assert main(["run", "age_groups", f"{data_root}/sf0.001", "--out", target]) == 0
    written = {r.age_group: r.victims for r in spark.read.parquet(target).collect()}
    from blotter.plans import victims
    assert written == {r.age_group: r.victims for r in victims.age_groups(spark, f"{data_root}/sf0.001").collect()}
