"""Reports on the warehouse layers: dashboard panels, videos, audience, content, model quality and ingestion."""
