"""Readers and writers: input tables, landed files, the history store and run outputs."""
