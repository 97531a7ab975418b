import os

import pytest

from profilekit.session import checkpoint_root, choose_root, run_folder


def test_configured_root_wins():
    assert choose_root("hdfs://shared/ck", "/other", "yarn") == "hdfs://shared/ck"
    assert choose_root(None, "s3a://b/ck", "k8s://x") == "s3a://b/ck"


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        choose_root(None, None, "spark://master:7077")


def test_local_without_setting_gets_a_new_folder():
    a, b = choose_root(None, None, "local[2]"), choose_root(None, None, "local[2]")
    assert a != b and os.path.isdir(a) and os.path.isdir(b)


def test_run_folders_are_fresh_and_under_the_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/profilekit/job/")
