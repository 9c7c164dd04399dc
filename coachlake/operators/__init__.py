"""General-purpose DataFrame operators that keep tasks balanced under data skew."""
