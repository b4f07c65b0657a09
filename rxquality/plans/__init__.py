"""End-to-end plans over a folder of raw tables, and one function per named query."""
