"""DataFrame operators, one module per analysis phase."""
