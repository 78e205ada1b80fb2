"""Readers and writers: files, landed text lines, databases and paged APIs."""
