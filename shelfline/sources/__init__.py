"""Readers for the catalogue's raw inputs."""
