"""Storage layer: data lake zones, tables, JSON documents and manifests."""
