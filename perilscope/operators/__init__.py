"""DataFrame operators: losses in, report tables out."""
