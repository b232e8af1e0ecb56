"""Reports on data quality, the topic, sales, marketing and traffic."""
