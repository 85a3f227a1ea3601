"""Incremental jobs that process the files added to a folder since their last run, update a stored table, and stop.

Each job keeps its checkpoint and tables in a `state_dir`. Processing is exactly-once even if a job is
interrupted, and late data is never dropped.
"""
