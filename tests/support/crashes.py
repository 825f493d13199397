"""Fault injection for simulating a job crash at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shorelens.storage.folders import Folder


@contextmanager
def crash_before_commit(table: str) -> Iterator[None]:
    """Inject a failure after a batch of `table` is staged but before it is committed, and assert the block raises."""
    original_staged = Folder.staged

    @contextmanager
    def failing_staged(folder: Folder, name: str) -> Iterator[Folder]:
        with original_staged(folder, name) as staging_folder:
            yield staging_folder
            if folder.uri.endswith(f"/{table}"):
                raise OSError("power cut")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="power cut"
    ):
        monkeypatch.setattr(Folder, "staged", failing_staged)
        yield
