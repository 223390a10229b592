"""Readers and writers: input tables, the result store, exports."""
