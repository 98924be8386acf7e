"""Readers and writers: input tables, published reports, feed files, stores."""
