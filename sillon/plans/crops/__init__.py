"""Analytics on ten years of crop history: production, subsidies, yield trends and yield drivers."""
