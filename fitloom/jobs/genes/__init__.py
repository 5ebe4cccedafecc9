"""Gene read count jobs: PCA, pairwise sample distances and multidimensional scaling (MDS)."""
