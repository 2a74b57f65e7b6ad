"""Readers and writers for CSV deliveries, Bronze feeds and warehouse directories."""
