"""Test that jobs that write, iterate or train handle empty input."""

import pytest

from ranktide.catalog import QUERIES
from tests.rows import write_data_folder

ACTIVE_PACKAGES = ("plans", "sources", "models", "streaming")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


def test_not_null_check_passes_on_empty_input(spark, empty_dir):
    profile = QUERIES["check_not_null"](spark, empty_dir).collect()
    assert [row[2:] for row in profile] == [(0, 0, 0, True)] * 10
