"""End-to-end batch jobs: fetch, load, rebuild and publish."""
