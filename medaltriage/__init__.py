"""Spark jobs for an orders pipeline, its error log, its documentation index and a
question-triage assistant.

Operators in :mod:`medaltriage.operators` take and return DataFrames; jobs in
:mod:`medaltriage.plans` read the named tables under a root folder, run the operators
and write their tables; :mod:`medaltriage.streaming` keeps the same results current
with Structured Streaming.
"""

__version__ = "0.1.0"
