"""Table operators over adjacency and link frames."""
