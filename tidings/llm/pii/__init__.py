"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

``candidates`` finds overlapping candidate spans and extracts their features, ``examples`` generates
labelled training data, and ``redaction`` trains boosted trees on it and applies them to a corpus.
"""
