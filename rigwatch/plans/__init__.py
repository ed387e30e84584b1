"""Batch jobs, organized by subject area.

Each module defines DataFrame transforms and the jobs that apply them to a data directory.
Unless a job states otherwise, strings are matched exactly, null keys form their own group,
events are not deduplicated, and dates are in UTC.
"""
