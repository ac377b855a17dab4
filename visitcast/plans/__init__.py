"""Batch jobs.

Functions that take an ``output`` are complete jobs and create a new run under it; see :mod:`visitcast.sources.runs`.
Functions that take a ``folder`` are job steps and write to the calling job's run directory.
"""
