"""Track the state of a polled lock over a slice of commands when its initial holder is unknown."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

#: A key's value, or None if it is absent, and its deadline in microseconds.
Entry = tuple[str | None, int]
#: Sentinel deadline for an entry that never expires.
NO_EXPIRY = 2**63 - 1

# A slice over these limits gets no forecast, which adds replay passes but does not affect results.
_MAX_CANDIDATE_HOLDERS = 1_024
_WORK_BUDGET_PER_COMMAND = 32


class LockTakeoverAccumulator:
    """Computes the final lock state for each request that could acquire the lock first.

    Candidates are the requests within one lease of the slice's start, since the unknown holder's
    lease has expired by then. Each candidate starts its own history, and histories merge when
    the same request acquires the lock in them. Histories are kept in a min-heap by deadline, so
    a request visits only those in which it succeeds.
    """

    def __init__(self) -> None:
        self._first_times: list[int] = []
        self._longest_lease = 0
        self._histories: list[tuple[float, list[int], Entry]] = []
        self._effort_left = _MAX_CANDIDATE_HOLDERS

    def request(self, now_us: int, entry: Entry) -> None:
        """Record a lock request, which writes ``entry`` only if the key is absent."""
        self._effort_left += _WORK_BUDGET_PER_COMMAND
        if entry[1] != NO_EXPIRY:
            self._longest_lease = max(self._longest_lease, entry[1] - now_us)
        merged = []
        while self._histories and self._histories[0][0] <= now_us:
            smaller, merged = sorted(
                [merged, heapq.heappop(self._histories)[1]], key=len
            )
            merged.extend(smaller)
        if self._may_be_first(now_us):
            self._first_times.append(now_us)
            merged.append(now_us)
        if merged:
            heapq.heappush(self._histories, (entry[1], merged, entry))

    def apply(self, update_fn: Callable[[Entry], Entry]) -> None:
        """Apply a write other than a lock request to every history."""
        self._effort_left += _WORK_BUDGET_PER_COMMAND - len(self._histories)
        times_by_entry: dict[Entry, list[int]] = {}
        for _, times, entry in self._histories if self._effort_left >= 0 else ():
            if (
                existing_times := times_by_entry.setdefault(update_fn(entry), times)
            ) is not times:
                existing_times.extend(times)
        self._histories = sorted(
            (-math.inf if entry[0] is None else entry[1], times, entry)
            for entry, times in times_by_entry.items()
        )

    def outcomes(self) -> list[tuple[int, Entry]]:
        """Return the request time and final entry of each candidate, sorted by time."""
        return sorted(
            (time, entry) for _, times, entry in self._histories for time in times
        )

    def _may_be_first(self, now_us: int) -> bool:
        times = self._first_times
        return not times or (
            times[-1] < min(now_us, times[0] + self._longest_lease)
            and len(times) < _MAX_CANDIDATE_HOLDERS
        )
