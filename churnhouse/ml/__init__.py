"""Feature engineering and models for churn, pricing and customer segmentation."""
