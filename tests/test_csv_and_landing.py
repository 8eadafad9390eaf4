"""Tests for reading CSV files from lines and directories. All file content, including malformed lines, is synthetic."""

from __future__ import annotations

import csv
import io
import os

import pytest
from hypothesis import settings

from churnhouse.errors import DataQualityError, MissingInputError
from churnhouse.sources.landing import read_download
from tests.comparing import collect_sorted_tuples
from tests.rows import HEADER


def test_download_id_is_stable_until_a_file_changes(spark, tmp_path):
    def read_download_keys() -> list[tuple]:
        return collect_sorted_tuples(
            read_download(spark, str(tmp_path), "export")[0],
            "download_id",
            "dataset_slug",
        )

    (tmp_path / "a.csv").write_text(HEADER)
    download_keys = read_download_keys()
    assert read_download_keys() == download_keys
    for name, text in [("a.csv", HEADER), ("a.csv", HEADER + "\n"), ("b.csv", "")]:
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (7, 7))
        download_keys += read_download_keys()
    assert len(set(download_keys)) == 4
    assert (
        read_download(spark, str(tmp_path), "export")[0]
        .first()
        .downloaded_at.timestamp()
        == 7
    )


def test_file_ignored_by_spark_raises_data_quality_error(spark, tmp_path):
    (tmp_path / "_export.csv").write_text(HEADER)
    with pytest.raises(DataQualityError, match="_export.csv"):
        read_download(spark, str(tmp_path), "export")


def test_missing_directory_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_download(spark, str(tmp_path / "absent"), "export")
