"""Data quality: declarative rules that validate a build, and audits that detect anomalies."""
