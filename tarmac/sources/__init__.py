"""Readers, loaders and exporters."""
