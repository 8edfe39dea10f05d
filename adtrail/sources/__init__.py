"""Readers and writers of archived pages, stored listings, run logs and snapshots."""
