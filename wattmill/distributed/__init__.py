"""Exact distributed algorithms for work that a plain window or join would run in a single task.

They are domain-agnostic and tolerate data skew, even when one group has a third of the rows.
"""
