"""Readers and writers: landed tables, API pages, the message topic and the keyed store."""
