"""Readers and writers for a lake's directories and catalog tables."""
