"""Accounting operators: pure DataFrame -> DataFrame functions."""
