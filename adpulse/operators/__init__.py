"""Relational building blocks shared by the reports: joins, totals and ranks."""
