"""Deficit round-robin scheduling of token queues, which any task can resume from any round.

In each round, every queue is credited a quantum, its target share of one window. It then emits as
many whole tokens as its credit allows and carries the remainder, its deficit, into the next round.
When a queue is exhausted, the remaining queues share the window. Credit grows linearly between
these events, so the deficits and positions before any round can be computed from queue sizes alone.
"""

import math
from bisect import bisect_right
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

# Credit units per token. Fixed-point arithmetic gives identical results in every task.
TOKEN = 1 << 40


class _Phase(NamedTuple):
    """Consecutive rounds with fixed quanta; no active queue is exhausted before the last round."""

    first_round: int
    credits: list[int]
    quanta: list[int]


@dataclass(slots=True)
class QueuedDocument:
    """A queued document, with its remaining token count (``left``) and the spans emitted so far."""

    left: int
    lengths: list[int] = field(default_factory=list)
    positions: list[int] = field(default_factory=list)


class Mixture:
    """A schedule that drains queues of ``sizes`` tokens in proportion to positive ``weights``."""

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self.sizes = sizes
        self.window = window
        self._phases = []
        first_round, credits = 0, [0] * len(sizes)
        while active := {
            q for q, size in enumerate(sizes) if credits[q] < size * TOKEN
        }:
            scale = window * TOKEN / sum(Fraction(weights[q]) for q in active)
            quanta = [
                math.ceil(scale * Fraction(w)) * (q in active)
                for q, w in enumerate(weights)
            ]
            self._phases.append(_Phase(first_round, credits, quanta))
            n_rounds = min(
                math.ceil(Fraction(sizes[q] * TOKEN - credits[q], quanta[q]))
                for q in active
            )
            credits = [
                credit + n_rounds * quantum
                for credit, quantum in zip(credits, quanta, strict=True)
            ]
            first_round += n_rounds

    def round_of(self, queue_index: int, token_index: int) -> int:
        """Return the round in which a queue emits the token at ``token_index``."""
        threshold = (token_index + 1) * TOKEN - 1
        next_index = bisect_right(
            self._phases, threshold, key=lambda p: p.credits[queue_index]
        )
        phase = self._phases[next_index - 1]
        return (
            phase.first_round
            + (threshold - phase.credits[queue_index]) // phase.quanta[queue_index]
        )

    def state_before(self, round_index: int) -> tuple[list[int], list[int]]:
        """Return each queue's emitted token count and deficit at the start of a round."""
        first_round, credits, quanta = self._phase_of(round_index)
        total_credits = [
            c + (round_index - first_round) * q
            for c, q in zip(credits, quanta, strict=True)
        ]
        emitted_counts = [
            min(size, credit // TOKEN)
            for size, credit in zip(self.sizes, total_credits, strict=True)
        ]
        return emitted_counts, [credit % TOKEN for credit in total_credits]

    def serve(self, queues: Sequence[deque[QueuedDocument]], rounds: range) -> None:
        """Run ``rounds``, recording each span's length and output position on its document."""
        emitted_counts, deficits = self.state_before(rounds.start)
        position = sum(emitted_counts)
        window = self.window
        nonempty_queues = [q for q, queue in enumerate(queues) if queue]
        for round_index in rounds:
            quanta = self._phase_of(round_index).quanta
            for q in nonempty_queues:
                token_budget, deficits[q] = divmod(deficits[q] + quanta[q], TOKEN)
                queue = queues[q]
                while token_budget and queue:
                    document = queue[0]
                    length = min(
                        token_budget, document.left, window - position % window
                    )
                    document.lengths.append(length)
                    document.positions.append(position)
                    document.left -= length
                    token_budget -= length
                    position += length
                    if not document.left:
                        queue.popleft()

    def _phase_of(self, round_index: int) -> _Phase:
        return self._phases[
            bisect_right(self._phases, round_index, key=lambda p: p.first_round) - 1
        ]
