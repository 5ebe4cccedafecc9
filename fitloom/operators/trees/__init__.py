"""Classification trees, random forests and boosted trees for a binary (0/1) label."""
