"""Readers and writers: event exports, model tables and stored reports."""
