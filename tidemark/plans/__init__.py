"""Jobs that read the delivered tables from a folder and compose operators."""
