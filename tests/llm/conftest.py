import pytest


@pytest.fixture
def without_broadcasts(settings):
    """Disable automatic broadcast joins so small tables use the same join strategy as large ones."""
    settings(autoBroadcastJoinThreshold="-1")
