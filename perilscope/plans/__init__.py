"""Named report queries over a folder of input tables, and the report run."""
