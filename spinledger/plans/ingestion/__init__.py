"""Web API ingestion: fetching, response log parsing, landed document assembly and monitoring."""
