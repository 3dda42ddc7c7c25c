"""Event-time completeness tracking for a single sender, based on its own, possibly skewed, clock.

Timestamps are epoch microseconds, and spans are closed intervals. Rows with no gap greater than ``lead`` form a
segment. A segment ahead of one that is still open is a clock jump: either the sender was down, or its clock is wrong.
A jump finalizes nothing until it has persisted. Even then, the gap it skipped stays open, so a corrected clock can
resume where it left off.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

Span = tuple[int, int]

MIN_TIMESTAMP = -(1 << 62)

# A jump is accepted once it spans ``lead`` and has held most of the sender's rows for this many consecutive batches.
PROBATION_BATCHES = 3

# Maximum number of finalized spans. Beyond this, the oldest are merged and the gaps between them finalized.
_MAX_SPANS = 8


def merge_spans(spans: Iterable[Span], max_gap: int = 1) -> list[Span]:
    """Sort the spans and merge those that are at most ``max_gap`` apart."""
    result: list[Span] = []
    for low, high in sorted(spans):
        if result and low - result[-1][1] <= max_gap:
            result[-1] = result[-1][0], max(high, result[-1][1])
        else:
            result.append((low, high))
    return result


def without(spans: Iterable[Span], excluded_spans: Sequence[Span]) -> list[Span]:
    """Subtract ``excluded_spans``, which must be sorted, from ``spans``."""
    result = []
    for low, high in spans:
        for start, end in excluded_spans:
            if start <= high and end >= low:
                result.append((low, start - 1))
                low = end + 1
        result.append((low, high))
    return [(low, high) for low, high in result if low <= high]


@dataclass
class Timeline:
    """Tracks finalized spans (``finished``) and open segments (``stretches``). ``disorder`` is the allowed lateness."""

    lead: int
    disorder: int
    finished: list[Span] = field(default_factory=list)
    stretches: list[Span] = field(default_factory=list)
    doubts: int = 0

    def take(
        self, arrivals: Sequence[tuple[int, int, int]]
    ) -> tuple[list[Span], list[Span]]:
        """Process a batch of ``(first_ts, last_ts, row_count)`` tuples. Return the newly due and the held-back spans."""
        new_spans = without(
            merge_spans(
                ((first_ts, last_ts) for first_ts, last_ts, _ in arrivals), self.lead
            ),
            self.finished,
        )
        self.stretches = merge_spans([*self.stretches, *new_spans], self.lead)
        max_ts_by_segment = {
            segment: last_ts
            for _, last_ts in new_spans
            for segment in self.stretches
            if segment[0] <= last_ts <= segment[1]
        }
        if not max_ts_by_segment:
            return [], []

        dominant = max(
            max_ts_by_segment,
            key=lambda segment: sum(
                row_count
                for _, last_ts, row_count in arrivals
                if segment[0] <= last_ts <= segment[1]
            ),
        )
        self.doubts = 0 if dominant == self.stretches[0] else self.doubts + 1
        accepted = {
            segment
            for segment in max_ts_by_segment
            if segment == self.stretches[0] or self._is_finished(segment[0] - self.lead)
        }
        completed_spans = []
        if (
            self.doubts >= PROBATION_BATCHES
            and max_ts_by_segment[dominant] - dominant[0] >= self.lead
        ):
            self.doubts = 0
            accepted.add(dominant)
            stale_segments = (
                segment
                for segment in self.stretches
                if segment < dominant and segment not in max_ts_by_segment
            )
            completed_spans = [
                (first_ts - self.lead, last_ts + self.lead)
                for first_ts, last_ts in stale_segments
            ]
        completed_spans += [
            (segment[0] - self.lead, max_ts_by_segment[segment] - self.disorder)
            for segment in accepted
        ]
        return self._finish(completed_spans), sorted(
            max_ts_by_segment.keys() - accepted
        )

    def promise(self, watermark: int) -> list[Span]:
        """Finalize all timestamps before ``watermark`` and return the newly due spans."""
        return self._finish([(MIN_TIMESTAMP, watermark - 1)])

    def _is_finished(self, ts: int) -> bool:
        return any(low <= ts <= high for low, high in self.finished)

    def _finish(self, spans: list[Span]) -> list[Span]:
        previous, updated = self.finished, merge_spans([*self.finished, *spans])
        if len(updated) > _MAX_SPANS:
            updated = merge_spans([*updated, (updated[0][0], updated[-_MAX_SPANS][1])])
        self.finished = updated
        self.stretches = [
            (low, high)
            for low, high in self.stretches
            if without([(low, high + self.lead)], updated)
        ]
        return without(updated, previous)
