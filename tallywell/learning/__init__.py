"""Models trained on the fact table: treatment prediction, imputation, segmentation, forecasting."""
