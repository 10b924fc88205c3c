"""Keyed DataFrame -> DataFrame operators.

Every operator takes `keys`, the columns that identify one series (for example
`["series_id"]` or `["region"]`), and computes independently per key.
"""
