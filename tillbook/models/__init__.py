"""Sales models: forecasting, effect estimation, segmentation, recommendations and scoring."""
