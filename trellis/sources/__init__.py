"""Readers and writers: stored tables, raw text lines, delimited files, stages and catalog tables."""
