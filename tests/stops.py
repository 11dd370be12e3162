"""Fault injection that simulates a machine failure at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from depotflow.sinks.tables import Manifest


@contextmanager
def stopped_at_commit(number: int, committed: bool) -> Iterator[None]:
    """Inject a failure at the `number`th commit and assert that the block raises it.

    The failure occurs just after the commit takes effect if `committed`, otherwise just before.
    """
    call_counter = count(1)
    original_commit = Manifest.commit

    def commit_or_fail(manifest: Manifest, **state: object) -> None:
        should_fail = next(call_counter) == number
        if committed or not should_fail:
            original_commit(manifest, **state)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Manifest, "commit", commit_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
