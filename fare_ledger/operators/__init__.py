"""DataFrame transformations that are independent of storage paths and do not modify their inputs."""
