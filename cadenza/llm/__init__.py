"""Operators for preparing language-model training data: search, privacy, licences, secrets, language, duplicates, mixing."""
