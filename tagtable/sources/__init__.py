"""Readers and writers for feeds, id lists and archived datasets."""
