"""Readers and writers for the programme's tables and exchange files."""
