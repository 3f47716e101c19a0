"""Batch jobs that apply operators to stored tables.

Steps are ordered so that an interrupted job is safe to rerun. A failed read or write always fails
the job.
"""
