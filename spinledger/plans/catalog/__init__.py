"""Album, track and artist jobs keyed by ID. IDs are available in the document archive but not in the history."""
