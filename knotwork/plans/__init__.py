"""Building blocks for multi-step Spark jobs: checkpoints, task sizing and hot-key handling."""
