"""End-to-end batch jobs that chain operators and write their output."""
