"""Next-close forecasting models: per-symbol recurrent networks and linear baselines."""
