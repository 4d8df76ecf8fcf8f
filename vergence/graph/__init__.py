"""Client graph construction, embeddings, segmentation and lookalike scoring."""
