"""Ingestion of raw deliveries: folders of four source files, each with its own header and layout.

`files` splits the files into record chunks, `records` validates and casts the records, `audit`
profiles them, and `refresh` loads them into the warehouse.
"""
