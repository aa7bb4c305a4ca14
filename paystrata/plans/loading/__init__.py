"""Jobs that ingest, validate and repair the raw inputs."""
