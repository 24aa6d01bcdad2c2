"""DataFrame -> DataFrame operators that accept batch and streaming inputs."""
