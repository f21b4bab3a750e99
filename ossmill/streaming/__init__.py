"""Structured Streaming jobs: alarm landing and its continuous consumers,
provisioning file pickup and per-batch service upserts."""
