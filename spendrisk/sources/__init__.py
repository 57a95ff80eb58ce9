"""Readers and writers: the raw transaction feed and the two result exports."""
