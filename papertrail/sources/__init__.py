"""Readers: raw tables or files in, clean typed DataFrames out."""
