"""Readers and writers: tables, layers, CSV, JSON result files and the topic."""
