"""Readers: message streams, landed log files, dimension tables and the store."""
