"""The command-line entry point runs the jobs end to end."""

from __future__ import annotations

import glob
import os

from leadmill.cli import main
from leadmill.session import work_dir


def test_stats_and_export_commands(spark, small_dir, capsys):
    main(["stats", "--tables", small_dir])
    assert "avg_score" in capsys.readouterr().out
    target = work_dir(spark, "test-cli") + "/contacts"
    main(["export", "--tables", small_dir, "--file", target])
    assert "contacts written" in capsys.readouterr().out
    files = glob.glob(os.path.join(target.replace("file:", "", 1), "part-*.csv"))
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().startswith("EMAIL;PRENOM;NOM")


def test_qualify_command(spark, small_dir, capsys):
    out = work_dir(spark, "test-cli-qualify")
    main(["qualify", "--tables", small_dir, "--out", out])
    printed = capsys.readouterr().out
    assert "processed" in printed and "rejected" in printed
