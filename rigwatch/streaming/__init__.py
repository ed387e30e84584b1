"""Structured Streaming jobs.

The ``start`` functions take a message stream and return running queries, which resume from their
checkpoints. The corresponding jobs run the same queries over all available messages in a data
directory's log and return the output. By default, a job uses a new directory on shared storage. Given
a ``folder``, it resumes from the checkpoint there and reads only files added since the last run.
"""
