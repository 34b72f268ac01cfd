"""A function's results, remembered within one task."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """``self[key]`` is ``make(key)``.  Long keys are not kept, and a full
    memory starts anew, so it stays small on any text."""

    def __init__(self, make: Callable, most: int = 100_000, longest: int = 40):
        super().__init__()
        self.make, self.most, self.longest = make, most, longest

    def __missing__(self, key: str):
        value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value
