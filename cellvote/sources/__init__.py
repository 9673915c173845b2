"""Readers: the stored tables, delimited files, json record files and workbooks."""
