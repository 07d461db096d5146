"""The reports, grouped by subject, and their reference SQL."""
