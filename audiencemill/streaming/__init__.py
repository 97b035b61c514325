"""Structured Streaming jobs.

Each job checkpoints under its output folder. When restarted with the same output, it
resumes without losing or duplicating rows. No job uses a watermark, because rows in
these feeds arrive up to a month late and late data must not be dropped.
"""
