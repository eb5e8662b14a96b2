"""Fault injection for table writes."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from starsift.sources.files import Location
from starsift.sources.versions import FINISHED_MARKER
from starsift.tables import Table


@contextmanager
def stopped_while_writing(table: Table):
    """Inject a failure between writing the table's files and its completion marker, and expect the block to raise."""
    original_touch = Location.touch

    def touch_or_fail(location):
        if f"/{table.name}/" in location.path and location.path.endswith(
            FINISHED_MARKER
        ):
            raise OSError("stopped on purpose")
        original_touch(location)

    with patch.object(Location, "touch", touch_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
