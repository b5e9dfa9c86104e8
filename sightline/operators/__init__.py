"""DataFrame-to-DataFrame building blocks the jobs compose."""
