"""Jobs for the laboratory mice dataset: ranking, least squares, ROC curves and a dose-response network."""
