"""Readers that parse landed files into typed rows and flag invalid records."""
