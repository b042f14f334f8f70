"""Command jobs: apply a table of commands in seq order and produce new table states."""
