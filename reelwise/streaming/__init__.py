"""Structured Streaming jobs that incrementally update tables as ratings arrive.

Each job takes a streaming DataFrame and a folder for its checkpoint and output table. Restarting with the same
folder resumes without losing or duplicating rows. No job uses a watermark, because late ratings must always be
counted. Without an ``interval``, a job processes all available data and then stops.
"""
