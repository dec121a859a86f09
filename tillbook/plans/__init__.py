"""Batch jobs that run operators, write the results and enforce data quality checks.

Every job commits a new version to its ``output`` folder, so a rerun atomically replaces the
previous result and an interrupted run is never visible. See :mod:`tillbook.toolkit.folders`.
"""
