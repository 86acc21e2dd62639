"""Brute-force reference implementation of the library that processes one message at a time in plain Python, without Spark."""
