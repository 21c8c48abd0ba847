"""Fault injection to simulate an application crash partway through a job."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from galebook.filesystem import FileSystem


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Fail commit ``number`` after its rows are written but before it is published, and expect the block to raise."""
    original_publish = FileSystem.publish_text
    commit_counter = itertools.count(1)

    def publish_or_fail(fs: FileSystem, path: str, text: str) -> None:
        if next(commit_counter) == number:
            raise RuntimeError("stopped by the test")
        original_publish(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(FileSystem, "publish_text", publish_or_fail)
        yield
