"""Jobs for prompt-answer text data: vocabularies, word embeddings and a small transformer."""
