"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from wardlake.storage.scratch import materialize, get_shared_dir, short_lived_scratch


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    shared_dir = Path(get_shared_dir(spark))
    original_paths = set(shared_dir.iterdir())
    with short_lived_scratch():
        assert materialize(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - original_paths) == 1
    assert set(shared_dir.iterdir()) == original_paths


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_not_called()
