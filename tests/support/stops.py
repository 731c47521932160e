"""Fault injection for the worst-case crash: after a job has written all the data for a commit."""

from itertools import count
from unittest.mock import patch

from tallyline.sources.store import Store


class SimulatedCrash(Exception):
    pass


def crash_at_commit(commit_number, completed=False):
    """Patch `Store.commit` to raise `SimulatedCrash` just before the given commit, or just after it if `completed`."""
    original_commit = Store.commit
    commit_counter = count(1)

    def commit_or_crash(store):
        if next(commit_counter) != commit_number:
            return original_commit(store)
        if completed:
            original_commit(store)
        raise SimulatedCrash

    return patch.object(Store, "commit", commit_or_crash)
