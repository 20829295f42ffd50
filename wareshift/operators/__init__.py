"""Relational building blocks composed from built-in DataFrame operations."""

from wareshift.operators.latest import latest_per_key
from wareshift.operators.intervals import meeting_pairs
from wareshift.operators.resolve import resolve_in_batch_order, resolve_whole_batches
from wareshift.operators.numbering import dense_sequence

__all__ = ["latest_per_key", "meeting_pairs", "resolve_in_batch_order", "resolve_whole_batches",
           "dense_sequence"]
