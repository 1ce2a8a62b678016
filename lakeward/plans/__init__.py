"""End-to-end pipelines that orchestrate the other packages' jobs, and the lake they write to."""
