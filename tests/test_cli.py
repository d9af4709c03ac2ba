"""The command line entry points."""

from __future__ import annotations

import os

from basketry.__main__ import main, named_queries


def test_list_names_queries(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "retention_monthly:" in out and "top_categories:" in out
    assert "line_amounts" in named_queries() and len(named_queries()) > 50


def test_query_writes_result(spark, medium_dir, workdir):
    out = os.path.join(workdir, "top")
    assert main(["query", "top_categories", "--data", medium_dir, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 3
    assert main(["query", "no_such_query", "--data", medium_dir, "--out", out], spark=spark) == 2
