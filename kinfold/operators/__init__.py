"""General-purpose DataFrame transformations, independent of any particular study.

Operators that select one row among several take an explicit ordering, so results never depend on
partitioning or arrival order.
"""
