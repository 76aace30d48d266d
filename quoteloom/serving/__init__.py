"""Serving layer for dashboards and API clients: latest values, histories, lookups, JSON exports."""
