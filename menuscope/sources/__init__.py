"""Readers for the listing tables and scraped files, and the output table store."""
