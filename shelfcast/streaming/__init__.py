"""Streaming jobs that update tables as files arrive, with exactly-once semantics across restarts.

Stores can report months late and no row may be dropped, so a watermark could never evict anything
from a state store. State is kept in warehouse tables instead, where it uses no executor memory,
is read only for the dates in each micro-batch, and benefits from partial aggregation and skew
handling like any batch query.
"""
