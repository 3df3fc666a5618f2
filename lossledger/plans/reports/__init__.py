"""User-facing reports on loss totals, trends and supporting evidence."""
