"""Readers and writers: document collections, JDBC tables, word lists and report sinks."""
