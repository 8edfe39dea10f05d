"""Structured Streaming jobs over landing folders of listings and archived pages.

Every job is restartable from its checkpoint. Aggregating jobs write each micro-batch's
updated rows into a folder named after the batch id (overwritten when a batch is replayed),
so a replay never duplicates rows and the final table is the latest row per key.
"""
