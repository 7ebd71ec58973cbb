"""Readers and writers of the tables the analyses consume and produce."""
