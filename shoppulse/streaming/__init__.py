"""Structured Streaming jobs: log collection, daily-active-device upserts,
order relay and upserts, and streaming aggregates.

Every job has one entry point taking input, output and checkpoint paths and
a trigger; it returns the running ``StreamingQuery`` (or queries). A
``*_table`` companion runs the job to completion over a table folder and
reads its output back as a DataFrame.
"""
