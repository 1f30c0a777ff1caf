"""Batch jobs and reports, one package per domain.

In each package, transforms take and return DataFrames, jobs handle I/O, and ``queries`` runs them
against a snapshot directory through functions that take ``(spark, data_dir)``.
"""
