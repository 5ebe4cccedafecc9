"""Jobs for high-dimensional data: ridge, lasso and elastic net."""
