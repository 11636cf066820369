"""Fault injection that simulates a cluster failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from chargelake.sources.files import Folder


@contextmanager
def stopping_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure between writing and publishing a version of `table`, and assert that the block raises it."""
    original_write_text = Folder.write_text

    def write_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if f"/{table}/" in folder.path:
            raise OSError("stopped on purpose")
        original_write_text(folder, name, text)

    with patch.object(Folder, "write_text", write_text_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
