"""Loads landed documents into the history table: validation, flattening, appending and the weekly cycle."""
