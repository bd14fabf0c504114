"""Text writers for the job results."""
