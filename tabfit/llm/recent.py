"""A bounded memory of computed values that keeps what is in use."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class Recent:
    """Remembers about ``most`` values by key.

    When half of that is reached, the values become the older generation. Those asked for again are
    taken over from there, the others are forgotten at the next turn.
    """

    def __init__(self, make: Callable[[list], Iterable], most: int) -> None:
        self.make, self.half, self.values, self.older = make, most // 2, {}, {}

    def holding(self, keys: set) -> dict:
        """Values that include those of all ``keys``; missing ones are made together."""
        if len(self.values) > self.half:
            self.values, self.older = {}, self.values
        missing = keys.difference(self.values)
        kept = missing.intersection(self.older)
        self.values.update((k, self.older[k]) for k in kept)
        new = list(missing.difference(kept))
        self.values.update(zip(new, self.make(new), strict=True))
        return self.values
