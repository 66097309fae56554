"""Spark MLlib models trained on comments."""
