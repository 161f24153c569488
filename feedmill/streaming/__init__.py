"""Structured Streaming jobs that incrementally update output tables.

A job takes streaming DataFrames and a work folder for its checkpoint and tables. It processes the available
data and stops, or keeps running if given a trigger interval, and it always resumes from its checkpoint. No job
sets a watermark: these feeds deliver rows days late, and late data must not be dropped.

A checkpoint and its tables must stay in sync. To restart a job from scratch, give it a new work folder.
"""
