"""Readers and writers for log directories, XML events, CSV extracts and result tables."""
