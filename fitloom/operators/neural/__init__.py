"""Small neural networks on DataFrames. Executors do all per-row work; only weights and gradients are transferred."""
