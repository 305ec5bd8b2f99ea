"""Batch jobs.

Each module contains DataFrame transformations, and entry points that take a SparkSession and an
input directory. Entry points that write tables also take an output directory.
"""
