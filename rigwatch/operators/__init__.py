"""Reusable DataFrame operators.

Keys can be heavily skewed: the main branch, a soak-tested build or a busy device may account for a
large share of all rows. These operators therefore never collect a group's rows in a single task.
"""
