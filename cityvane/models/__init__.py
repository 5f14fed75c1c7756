"""Learned and pretrained models: headline sentiment, next-day forecasts and station types."""
