"""MLlib pipelines: segments, revenue, payment method and recommendations."""
