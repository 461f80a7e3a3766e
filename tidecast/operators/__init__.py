"""DataFrame-to-DataFrame building blocks: rollups, windows, diagnostics and models."""
