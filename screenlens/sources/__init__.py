"""Readers and writers of the registry's tables and of the jobs' outputs."""
