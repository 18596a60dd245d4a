"""Statistical models over clean series: smoothing, outliers, forecasts, similarity and risk."""
