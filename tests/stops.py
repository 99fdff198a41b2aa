"""Helpers for injecting a failure at a chosen write and inspecting the partial output."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from tunewright.sources.files import Folder


@contextmanager
def stopped_at(dataset: str):
    """Simulate a crash just before ``dataset`` is published. The block must try to publish it."""
    original_rename = Folder.rename

    def rename_or_fail(folder, name, new_name):
        if new_name.split("/")[0] == dataset:
            raise InterruptedError(f"stopped at {dataset}")
        original_rename(folder, name, new_name)

    with patch.object(Folder, "rename", rename_or_fail):
        with pytest.raises(Exception, match=f"stopped at {dataset}"):
            yield


def list_datasets(out_dir: str) -> set[str]:
    return {path.name for path in Path(out_dir).iterdir() if path.name[0] not in "_."}


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
