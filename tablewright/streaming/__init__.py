"""Streaming writers and streaming aggregates."""
