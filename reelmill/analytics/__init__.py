"""Reports on the movie catalogue, cast and crew, and trending charts."""
