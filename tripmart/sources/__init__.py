"""Readers and writers: typed trip scans, the zone lookup, monthly landing, table sinks."""
