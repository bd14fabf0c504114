"""What a Python worker remembers between tasks, within bounds."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache


@lru_cache(maxsize=1)
def worker_model(build: Callable, *arguments):
    """The one large model that a worker holds.  Workers live on from stage to
    stage, so the next stage's model takes the place of the last one's."""
    return build(*arguments)


class Memo(dict):
    """Computes missing values and remembers them.

    When ``entries`` keys are in, those met since the last time this happened
    are kept aside and the rest is forgotten, so frequent keys stay and at
    most twice ``entries`` values are held.  Keys longer than ``longest`` are
    computed but not remembered.
    """

    def __init__(self, compute: Callable, entries: int, longest: int):
        super().__init__()
        self.compute, self.entries, self.longest = compute, entries, longest
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.entries:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
