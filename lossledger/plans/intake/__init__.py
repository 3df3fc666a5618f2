"""Read, parse and validate delivered files before anything is stored."""
