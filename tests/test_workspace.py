"""Where jobs write: under the session's checkpoint folder, a new folder per run."""

from postflow.workspace import checkpoint_root, run_folder


def test_runs_get_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/postflow/job/") and second.startswith(f"{root}/postflow/job/")
