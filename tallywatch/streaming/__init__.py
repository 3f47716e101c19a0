"""Structured Streaming jobs.

No job uses a watermark, because late transactions must still be screened. Every job can be stopped
at any time and resumed from its checkpoint without losing or duplicating rows.
"""
