"""The monthly batch job end to end on small made-up drop files."""

from __future__ import annotations

import os


def test_run_folder_is_removed(spark, workdir):
    from basketry.session import materialize, run_folder

    with run_folder(spark, "scope-test") as root:
        df = materialize(spark.range(3), "inside")
        assert df.count() == 3
        local = root.replace("file:", "")
        assert os.path.isdir(local)
    assert not os.path.exists(local)
