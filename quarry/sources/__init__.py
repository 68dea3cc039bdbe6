"""Readers and writers: side lists, link lists, delimited text, file trees, policies, sinks."""
