"""Structured Streaming jobs: webhook ingestion and tables updated incrementally from bronze.

None of them sets a watermark, because webhooks can arrive weeks late and must still be counted.
"""
