"""The reports from the command line, and on executors that lack the package."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from bookwatch.llm.__main__ import main
from bookwatch.llm.queries import REPORTS

STANDALONE_LOAD_SCRIPT = """
import pickle, sys
from pyspark import Broadcast
from pyspark.core import broadcast
broadcast._from_id = lambda _: Broadcast
sys.modules["bookwatch"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


def test_every_report_is_written_by_tasks_that_need_no_import_of_ours(
    spark, data_dir, tmp_path, monkeypatch
):
    tasks = []

    def recorded(_, task):
        tasks.append(cloudpickle.dumps(task))
        return tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recorded)
    for name in (report.__name__ for report in REPORTS):
        main([name, str(data_dir / "sf0.001"), str(tmp_path / name)], spark)
        assert not spark.read.parquet(str(tmp_path / name)).isEmpty()
    assert tasks
    command = [sys.executable, "-c", STANDALONE_LOAD_SCRIPT]
    subprocess.run(command, input=cloudpickle.dumps(tasks), check=True)


def test_a_report_has_to_be_named():
    with pytest.raises(SystemExit):
        main(["unknown", "in", "out"])
