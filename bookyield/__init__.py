"""Apache Spark pipelines that compute cost per booking from raw booking webhooks and ad spend files."""
