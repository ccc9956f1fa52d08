"""Fault injection: fail a job after it does its work but before it commits to the journal."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from sylvamix.sources.journal import Journal


@contextmanager
def stopped_at_entry(number: int):
    """Fail the enclosed job just before it writes its `number`th journal entry."""
    original_append = Journal.append
    attempts = count(1)

    def failing_append(journal, entry):
        if next(attempts) == number:
            raise OSError("simulated stop")
        original_append(journal, entry)

    with patch.object(Journal, "append", failing_append):
        with pytest.raises(Exception, match="simulated stop"):
            yield
