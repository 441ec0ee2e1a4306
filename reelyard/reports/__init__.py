"""Reports on the catalog's movies, genres and production companies."""
