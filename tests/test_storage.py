from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daybook.session import run_concurrently
from daybook.storage import FileSystem, Stage, materialize, get_shared_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_stage_is_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Stage.temporary(spark) as stage:
        df, metrics = stage.keep_and_measure(spark.range(5), largest=F.max("id"))
        assert (df.count(), metrics) == (5, {"largest": 4})
        raise ZeroDivisionError
    assert not Path(stage.folder).exists()


def test_move_does_not_overwrite_existing_target(spark, tmp_path):
    for name in ("source", "target"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).move(
            f"{tmp_path}/source", f"{tmp_path}/target"
        )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
