"""Fault injection for failing a job immediately before or after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from calltally.storage.warehouse import Transaction


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure at the ``number``-th commit, once its data is written, and assert that the block raises it."""
    original_commit = Transaction._commit
    commit_counter = count(1)

    def failing_commit(transaction: Transaction) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_commit(transaction)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with patch.object(Transaction, "_commit", failing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
