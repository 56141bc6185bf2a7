"""Whole jobs over a folder of feeds: composition, the tables they write, entry points."""
