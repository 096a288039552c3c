"""Readers and writers for tables, raw text files, JSON documents and streaming sources."""
