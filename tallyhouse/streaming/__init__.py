"""Structured Streaming jobs.

Each job is a class over streaming DataFrames that can run continuously, process its backlog and
stop, or finalize its output. The entry points replay an input folder through a job and return the
job's output.
"""
