"""Shared storage utilities for paths, small JSON documents and intermediate results."""
