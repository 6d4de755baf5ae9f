"""Readers and writers for corpus tables, article CSV files, text records and incrementally written tables."""
