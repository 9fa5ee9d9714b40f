"""Fault injection for simulating a job crash at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from deskfunnel.sources.manifests import ManifestStore


class InjectedStop(Exception):
    pass


@contextmanager
def stop_at_commit(
    table: str, earlier_commits: int = 0, after: bool = False
) -> Iterator[None]:
    """Allow `earlier_commits` commits to `table`, then raise just before or after the next one."""
    original_commit = ManifestStore.commit
    commit_counter = count()

    def commit_or_raise(store, manifest):
        should_raise = (
            manifest.spec.name == table and next(commit_counter) == earlier_commits
        )
        if after or not should_raise:
            original_commit(store, manifest)
        if should_raise:
            raise InjectedStop(table)

    with patch.object(ManifestStore, "commit", commit_or_raise):
        yield
