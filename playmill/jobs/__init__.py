"""Runnable jobs. Each reads from input paths, writes to an output directory and returns a small report.

The report is a lazy DataFrame, so it is only computed if the caller uses it. Every job is also a
subcommand of ``python -m playmill``.
"""
