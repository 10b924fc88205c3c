"""Readers for stored tables and landed payloads, and the sinks that write results."""
