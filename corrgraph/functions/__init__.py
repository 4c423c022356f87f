"""Column expressions shared by the operators (all built-in, JVM-side)."""

from corrgraph.functions.keys import degree_band, edge_priority, order_key, priority

__all__ = ["degree_band", "edge_priority", "order_key", "priority"]
