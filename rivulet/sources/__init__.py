"""Readers for the job suite's inputs."""
