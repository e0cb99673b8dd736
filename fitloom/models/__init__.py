"""Model training, selection and inference."""
