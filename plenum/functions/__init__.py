"""Column expressions: the criteria, source labels, clean content length, duplicate keys, exact rounding."""
