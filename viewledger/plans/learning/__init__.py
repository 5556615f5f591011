"""MLlib models for view forecasting, video segmentation and comment topic modelling."""
