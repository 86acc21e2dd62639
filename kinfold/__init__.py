"""Spark batch and streaming jobs that build nested documents from the change logs of related tables."""
