"""DataFrame-to-DataFrame transformations; no I/O happens here."""
