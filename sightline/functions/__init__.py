"""Column expressions shared by the jobs: code lists, NULL-aware helpers,
text repair and parsing, and geometry on WKT text."""
