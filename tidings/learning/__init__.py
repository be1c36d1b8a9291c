"""Spark MLlib models trained on reader ratings, the archive and prices."""
