"""Data quality checks that validate stored rows and incoming writes against table constraints."""
