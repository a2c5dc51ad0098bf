"""Readers and writers: tables, text and binary files, JSON responses, databases and saved models."""
