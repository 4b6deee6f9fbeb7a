"""Runnable jobs over a folder of tables, each with default parameters."""
