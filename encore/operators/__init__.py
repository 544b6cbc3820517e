"""Reusable relational building blocks: ordering and top-k, distributed
ranking, hierarchy walks, co-occurrence graphs and streaming-friendly sketches."""
