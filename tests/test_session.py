"""Where checkpoints and scratch tables go."""

import pytest

from histdim.session import checkpoint_root, choose_checkpoint_root, scratch_dir


def test_choice_of_checkpoint_folder():
    # Folder names and masters are made up for the test; nothing is read or written.
    assert choose_checkpoint_root("hdfs://a/ck", "hdfs://b/ck", "yarn") == "hdfs://a/ck"
    assert choose_checkpoint_root(None, "s3a://bucket/ck", "k8s://x") == "s3a://bucket/ck"
    assert choose_checkpoint_root(None, None, "local[8]") is None
    with pytest.raises(RuntimeError):
        choose_checkpoint_root(None, None, "yarn")


def test_scratch_folders_are_fresh_and_under_the_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
