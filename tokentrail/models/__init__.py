"""Price index, prediction, segmentation and forecasting models fitted to the stored sales data."""
