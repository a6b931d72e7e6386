"""Undirected graph algorithms implemented with joins and aggregations.

``nodes`` has a single column, ``node``. ``edges`` stores each edge once, as ``a`` < ``b`` with a
``weight``; ``directed_edges`` stores both directions as ``source`` and ``target``.

No step collects all neighbours of a high-degree node in one task. Iterative algorithms checkpoint
their state to shared storage, so losing an executor recomputes at most one step.
"""
