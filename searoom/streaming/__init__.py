"""Structured Streaming equivalents of the batch jobs, for use on a live feed.

Every job writes incrementally to a table, and can be stopped and restarted from its checkpoint
without losing or duplicating output.
"""
