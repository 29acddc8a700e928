"""Reusable DataFrame transformations.

Most are lazy. Those that need to evaluate their input (to assign IDs, size a join side, or iterate)
materialize an intermediate table when called; see ``voxtally.sources.scratch``.
"""
