"""Profile and cluster network connections to detect anomalous traffic."""
