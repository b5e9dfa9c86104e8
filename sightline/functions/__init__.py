"""Column expressions shared by the jobs: name cleaning, event times, labels, geometry."""
