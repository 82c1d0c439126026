"""Structured Streaming jobs: message ingestion, store upserts and admission."""
