"""Readers: delimited files, text, local values, file listings and JDBC."""
