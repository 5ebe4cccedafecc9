"""Chat log jobs: session histories, prompts and replies."""
