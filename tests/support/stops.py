"""Inject a failure after a job writes its data but before it creates the completion marker."""

from contextlib import contextmanager
from fnmatch import fnmatch
from unittest.mock import patch

import pytest

from bordereau.sources.files import Location


@contextmanager
def stopping_before_marker(pattern: str):
    """Fail the creation of any marker file whose path matches `pattern`, and assert that the block raises."""
    original_touch = Location.touch

    def touch_or_fail(marker: Location) -> None:
        if fnmatch(marker.path, pattern):
            raise OSError("stopped by the test")
        original_touch(marker)

    with patch.object(Location, "touch", touch_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
