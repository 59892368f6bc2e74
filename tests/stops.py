"""Fault injection helpers that simulate a job crash around a batch commit."""

from contextlib import contextmanager

import pytest

from knotwork.sources.store import TableStore


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stopping_at(version, published=False):
    """Crash once the files for ``version`` are written: just before the commit, or just after if ``published``."""
    original_publish = TableStore._publish

    def publish_with_crash(store, record):
        if published or record["version"] != version:
            original_publish(store, record)
        if record["version"] == version:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "_publish", publish_with_crash)
        yield
