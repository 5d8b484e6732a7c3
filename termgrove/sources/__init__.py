"""Readers and writers: the file feed, tables, text postings and text files."""
