"""Web-session analytics and per-visitor revenue prediction on Apache Spark."""
