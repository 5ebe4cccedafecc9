"""Jobs for stock quotes: batch and streaming forecasts with a small LSTM."""
