"""Readers: typed tables, text files, literal rows, sockets and generated rows."""
